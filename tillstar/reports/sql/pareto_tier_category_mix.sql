WITH spend AS (SELECT customer_id, sum((purchase_amount * 100)::BIGINT) AS cents FROM fact_purchases GROUP BY ALL)
SELECT customer_tier, category, count(DISTINCT tiers.customer_id) AS customers,
       sum(purchase_amount)::DECIMAL(20, 2) AS revenue,
       sum(purchase_amount) / sum(sum(purchase_amount)) OVER (PARTITION BY customer_tier) AS tier_revenue_share,
       coalesce(sum(purchase_amount) FILTER (discount_applied) / sum(purchase_amount), 0) AS promo_sales_ratio
FROM fact_purchases
LEFT JOIN dim_products USING (product_id)
JOIN (${reports/spend_tiers}) AS tiers ON tiers.customer_id IS NOT DISTINCT FROM fact_purchases.customer_id
GROUP BY customer_tier, category
