SELECT location_name, season,
       (row_number() OVER (PARTITION BY location_name, season ORDER BY sum(purchase_amount) DESC, product_id))::INT
           AS product_rank,
       product_id, item_name, category, sum(purchase_amount)::DECIMAL(20, 2) AS revenue, count(*) AS units_sold
FROM fact_purchases JOIN dim_products USING (product_id) JOIN dim_locations USING (location_id)
GROUP BY location_name, season, product_id, item_name, category
QUALIFY product_rank <= 3
