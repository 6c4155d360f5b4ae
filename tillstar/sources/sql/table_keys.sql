-- Each warehouse table's name with every one of its keys, or with a null key if it is empty.
SELECT table_name, key, amount
FROM (VALUES ('dim_customers'), ('dim_products'), ('dim_locations'), ('dim_shipping'), ('dim_payment'),
             ('fact_purchases')) AS names (table_name)
LEFT JOIN (
    SELECT 'fact_purchases' AS table_name, purchase_id AS key, purchase_amount AS amount FROM fact_purchases
    UNION ALL SELECT 'dim_customers', customer_id, NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id, NULL FROM dim_products
    UNION ALL SELECT 'dim_locations', location_id, NULL FROM dim_locations
    UNION ALL SELECT 'dim_shipping', shipping_id, NULL FROM dim_shipping
    UNION ALL SELECT 'dim_payment', payment_id, NULL FROM dim_payment
) USING (table_name)
