WITH members AS (
    SELECT 'dim_products' AS table_name, product_id AS member_id,
           min(product_id) OVER (PARTITION BY item_name, category) AS kept_id
    FROM dim_products
    UNION ALL SELECT 'dim_locations', location_id, min(location_id) OVER (PARTITION BY location_name) FROM dim_locations
    UNION ALL SELECT 'dim_shipping', shipping_id, min(shipping_id) OVER (PARTITION BY shipping_type) FROM dim_shipping
    UNION ALL SELECT 'dim_payment', payment_id, min(payment_id) OVER (PARTITION BY payment_method) FROM dim_payment
),
uses AS (
    SELECT purchase_id, unnest(['dim_products', 'dim_locations', 'dim_shipping', 'dim_payment']) AS table_name,
           unnest([product_id, location_id, shipping_id, payment_id]) AS member_id
    FROM fact_purchases
)
SELECT table_name, member_id, kept_id, count(purchase_id) AS purchases_moved
FROM members LEFT JOIN uses USING (table_name, member_id)
WHERE member_id <> kept_id
GROUP BY ALL
