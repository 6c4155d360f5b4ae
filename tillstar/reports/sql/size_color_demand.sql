SELECT category, size, sum(units)::BIGINT AS units_sold, sum(sales)::DECIMAL(20, 2) AS total_sales,
       first(color ORDER BY units DESC, color) AS top_performing_color
FROM (
    SELECT category, size, color, count(*) AS units, sum(purchase_amount) AS sales
    FROM fact_purchases JOIN dim_products USING (product_id)
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY category, total_sales DESC, size
