SELECT file_name, count(source_row) AS loaded_rows, rejected_lines,
       count(source_row) - count(review_rating) AS missing_ratings, count(DISTINCT customer_id) AS customers,
       coalesce(sum(purchase_amount), 0)::DECIMAL(20, 2) AS amount_total
FROM (
    SELECT file_name, count(*) FILTER (has_surplus) AS rejected_lines
    FROM (${sources/csv_fields})
    WHERE NOT is_header
    GROUP BY ALL
)
LEFT JOIN (${sources/read_purchase_csv}) USING (file_name)
GROUP BY ALL
