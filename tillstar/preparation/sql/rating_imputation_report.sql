WITH export AS (FROM raw_purchases)
SELECT category, count(review_rating) AS rated_rows, count(*) - count(review_rating) AS missing_rows,
       CASE WHEN max(category_median) IS NULL THEN 'overall' ELSE 'category' END AS fill_source,
       max(coalesce(category_median, overall_median)) AS fill_value,
       avg(review_rating) AS mean_before, avg(filled_rating) AS mean_after
FROM (${preparation/filled_ratings})
GROUP BY ALL
