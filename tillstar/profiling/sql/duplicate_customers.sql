SELECT customer_id, min(source_row) AS first_row, count(*) - 1 AS surplus_rows,
       coalesce(sum(purchase_amount) FILTER (place > 1), 0)::DECIMAL(20, 2) AS surplus_revenue,
       count(DISTINCT (age, gender, subscription_status)) AS attribute_versions
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_row) AS place FROM raw_purchases)
GROUP BY customer_id
HAVING count(*) > 1
