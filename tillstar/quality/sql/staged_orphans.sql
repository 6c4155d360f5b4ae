-- Each non-null id of a staged purchase that its dimension lacks.
SELECT *
FROM (
    SELECT stage_row, 'customer_id' AS column_name, customer_id AS missing_id
    FROM staged_purchases ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT stage_row, 'product_id', product_id FROM staged_purchases ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT stage_row, 'location_id', location_id FROM staged_purchases ANTI JOIN dim_locations USING (location_id)
    UNION ALL
    SELECT stage_row, 'shipping_id', shipping_id FROM staged_purchases ANTI JOIN dim_shipping USING (shipping_id)
    UNION ALL
    SELECT stage_row, 'payment_id', payment_id FROM staged_purchases ANTI JOIN dim_payment USING (payment_id)
)
WHERE missing_id IS NOT NULL
