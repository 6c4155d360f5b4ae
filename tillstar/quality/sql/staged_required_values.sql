WITH cells AS (
    SELECT 'staged_customers' AS table_name, *
    FROM (UNPIVOT (SELECT stage_row, COLUMNS(* EXCLUDE stage_row) IS NULL FROM staged_customers)
          ON COLUMNS(* EXCLUDE stage_row) INTO NAME column_name VALUE missing)
    UNION ALL
    SELECT 'staged_purchases', *
    FROM (UNPIVOT (SELECT stage_row, COLUMNS(* EXCLUDE stage_row) IS NULL FROM staged_purchases)
          ON COLUMNS(* EXCLUDE stage_row) INTO NAME column_name VALUE missing)
),
required (table_name, column_name) AS (
    SELECT 'staged_customers', name FROM pragma_table_info('staged_customers') WHERE cid > 0
    UNION ALL
    SELECT 'staged_purchases', name FROM pragma_table_info('staged_purchases')
    WHERE name NOT IN ('stage_row', 'customer_id', 'product_id', 'location_id', 'shipping_id', 'payment_id')
)
SELECT table_name, column_name, count(*) FILTER (missing) AS violations,
       min(stage_row) FILTER (missing) AS first_stage_row
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
