SELECT shipping_type, count(*) AS shipment_volume, avg(purchase_amount) AS average_order_value,
       avg(review_rating) FILTER (review_rating BETWEEN 1 AND 5) AS average_customer_rating,
       100 * avg(dim_customers.subscription_status::INT) AS subscriber_ratio_pct
FROM (SELECT DISTINCT * FROM purchase_feed) JOIN dim_customers USING (customer_id)
WHERE purchase_amount > 0 AND shipping_type IS NOT NULL
GROUP BY ALL
