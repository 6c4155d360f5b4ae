SELECT season, category, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS order_count,
       coalesce(sum(purchase_amount) FILTER (discount_applied = 'Yes') / sum(purchase_amount), 0) AS promo_sales_ratio,
       (rank() OVER (PARTITION BY season ORDER BY sum(purchase_amount) DESC))::INT AS category_sales_rank,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS sales_status
FROM (SELECT DISTINCT * FROM purchase_feed)
WHERE purchase_amount > 0 AND season IS NOT NULL AND category IS NOT NULL
GROUP BY season, category
