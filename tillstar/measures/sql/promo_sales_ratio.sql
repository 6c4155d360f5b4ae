WITH sliced AS (
    SELECT category, purchase_amount,
           unnest(['all', CASE WHEN discount_applied THEN 'discounted' ELSE 'full_price' END]) AS discount_slice
    FROM fact_purchases LEFT JOIN dim_products USING (product_id)
)
SELECT *, max(total_revenue) FILTER (discount_slice = 'discounted') OVER (PARTITION BY category) AS promo_revenue,
       coalesce(promo_revenue / total_revenue, 0) AS promo_sales_ratio
FROM (SELECT category, discount_slice, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue FROM sliced GROUP BY ALL)
