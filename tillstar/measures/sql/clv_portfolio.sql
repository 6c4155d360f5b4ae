SELECT age_group, subscription_status, loyalty_segment, count(*) AS order_count,
       sum(estimated_clv)::DECIMAL(22, 2) AS total_clv, avg(estimated_clv) AS average_clv
FROM fact_purchases LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
