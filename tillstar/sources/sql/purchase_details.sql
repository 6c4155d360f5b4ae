-- Every purchase with the values of its five dimensions.
SELECT fact_purchases.*, gender, age, age_group, subscription_status, item_name, category, location_name,
       shipping_type, payment_method
FROM fact_purchases
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_locations USING (location_id)
LEFT JOIN dim_shipping USING (shipping_id)
LEFT JOIN dim_payment USING (payment_id)
