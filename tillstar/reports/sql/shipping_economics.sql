SELECT shipping_type, count(*) AS shipment_volume,
       ((sum((purchase_amount * 200)::BIGINT) // count(*) + 1) // 2 * 0.01)::DECIMAL(10, 2) AS average_order_value,
       ((sum((review_rating * 200)::BIGINT) // count(*) + 1) // 2 * 0.01)::DECIMAL(3, 2) AS average_customer_rating,
       ((20000 * count(*) FILTER (subscription_status) // count(*) + 1) // 2 * 0.01)::DECIMAL(5, 2)
           AS subscriber_ratio_pct
FROM fact_purchases JOIN dim_shipping USING (shipping_id) JOIN dim_customers USING (customer_id)
GROUP BY ALL
ORDER BY shipment_volume DESC, shipping_type
