SELECT product_id, season, count(*) AS order_count,
       sum(stored.purchase_amount)::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (stored.purchase_amount <> merged.purchase_amount) AS changed_orders,
       sum(merged.purchase_amount)::DECIMAL(20, 2) AS revenue_after
FROM fact_purchases AS stored JOIN (${warehouse/purchase_corrections_merge}) AS merged USING (purchase_id)
GROUP BY ALL
