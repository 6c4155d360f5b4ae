SELECT location_name, category, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue,
       (rank() OVER (PARTITION BY location_name ORDER BY sum(purchase_amount) DESC))::INT AS category_sales_rank
FROM fact_purchases JOIN dim_products USING (product_id) LEFT JOIN dim_locations USING (location_id)
WHERE NOT discount_applied
GROUP BY location_name, category
QUALIFY category IN ('Shoes', 'Coats', 'Bags')
