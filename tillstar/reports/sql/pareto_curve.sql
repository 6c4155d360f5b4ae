SELECT customer_id, sum(purchase_amount)::DECIMAL(20, 2) AS total_customer_spend,
       (sum(sum(purchase_amount)) OVER downwards)::DECIMAL(20, 2) AS running_spend,
       (SELECT sum(purchase_amount) FROM fact_purchases)::DECIMAL(20, 2) AS total_company_revenue,
       percent_rank() OVER downwards AS customer_percentile
FROM fact_purchases
GROUP BY customer_id
WINDOW downwards AS (ORDER BY sum(purchase_amount) DESC)
