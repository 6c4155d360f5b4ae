-- The rows of a relation named purchases, with their own id and those of their four dimension members.
SELECT *, row_number() OVER (ORDER BY source_row) AS purchase_id,
       dense_rank() OVER (ORDER BY product_seen) AS product_id,
       dense_rank() OVER (ORDER BY location_seen) AS location_id,
       dense_rank() OVER (ORDER BY shipping_seen) AS shipping_id,
       dense_rank() OVER (ORDER BY payment_seen) AS payment_id
FROM (
    SELECT *, min(source_row) OVER (PARTITION BY item_purchased, category) AS product_seen,
           min(source_row) OVER (PARTITION BY location) AS location_seen,
           min(source_row) OVER (PARTITION BY shipping_type) AS shipping_seen,
           min(source_row) OVER (PARTITION BY payment_method) AS payment_seen
    FROM purchases
)
