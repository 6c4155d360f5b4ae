WITH cells AS (
    UNPIVOT raw_purchases
    ON COLUMNS(* EXCLUDE (source_row, customer_id, age, purchase_amount, review_rating, previous_purchases))
    INTO NAME name VALUE cell
),
counted AS (SELECT name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT name AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(cell) AS distinct_count,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM pragma_table_info('raw_purchases') LEFT JOIN counted USING (name)
WHERE type = 'VARCHAR'
GROUP BY ALL
