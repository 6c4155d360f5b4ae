SELECT 'staged_customers' AS table_name, customer_id AS key_value, count(*) AS staged_rows,
       count(DISTINCT row(*COLUMNS(* EXCLUDE stage_row))) AS versions,
       customer_id IN (SELECT customer_id FROM dim_customers) AS in_warehouse,
       min(stage_row) AS first_stage_row, max(stage_row) AS last_stage_row
FROM staged_customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING staged_rows > 1 OR in_warehouse
UNION ALL
SELECT 'staged_purchases', purchase_id, count(*) AS staged_rows, count(DISTINCT row(*COLUMNS(* EXCLUDE stage_row))),
       purchase_id IN (SELECT purchase_id FROM fact_purchases) AS in_warehouse, min(stage_row), max(stage_row)
FROM staged_purchases
WHERE purchase_id IS NOT NULL
GROUP BY purchase_id
HAVING staged_rows > 1 OR in_warehouse
