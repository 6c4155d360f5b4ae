WITH requested AS (
    SELECT DISTINCT unnest(['dim_products', 'dim_locations', 'dim_shipping', 'dim_payment']) AS table_name,
                    unnest([product_id, location_id, shipping_id, payment_id]) AS key
    FROM delete_requests
),
uses AS (
    SELECT purchase_id, unnest(['dim_products', 'dim_locations', 'dim_shipping', 'dim_payment']) AS table_name,
           unnest([product_id, location_id, shipping_id, payment_id]) AS key
    FROM fact_purchases
)
SELECT table_name, key AS member_id, count(purchase_id) AS blocking_purchases,
       CASE WHEN count(stored.key) = 0 THEN 'not_found'
            WHEN blocking_purchases > 0 THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM requested
LEFT JOIN (${sources/table_keys}) AS stored USING (table_name, key)
LEFT JOIN uses USING (table_name, key)
WHERE key IS NOT NULL
GROUP BY table_name, key
