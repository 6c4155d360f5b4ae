WITH scored AS (${reports/rfm_scores})
SELECT customer_segment, count(*) AS customer_count,
       ((20000 * count(*) // (SELECT count(*) FROM scored) + 1) // 2 * 0.01)::DECIMAL(5, 2) AS customer_share_pct,
       count(*) FILTER (gender = 'Male') AS male_count, count(*) FILTER (gender = 'Female') AS female_count
FROM (${reports/segment_labels})
GROUP BY customer_segment
ORDER BY count(*) DESC, customer_segment
