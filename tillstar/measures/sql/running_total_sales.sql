SELECT purchase_id, season, purchase_amount,
       (sum(purchase_amount) OVER (ORDER BY purchase_id))::DECIMAL(20, 2) AS running_total_sales,
       (sum(purchase_amount) OVER (PARTITION BY season ORDER BY purchase_id))::DECIMAL(20, 2) AS season_running_total
FROM fact_purchases
