SELECT location_name, shipping_type, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS order_count,
       avg(purchase_amount) AS aov
FROM (${sources/purchase_details})
WHERE gender = 'Female' AND subscription_status AND season IN ('Summer', 'Fall')
GROUP BY ALL
