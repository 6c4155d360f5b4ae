SELECT category, size, color,
       count(*) FILTER (season = 'Spring') AS spring_units, count(*) FILTER (season = 'Summer') AS summer_units,
       count(*) FILTER (season = 'Fall') AS fall_units, count(*) FILTER (season = 'Winter') AS winter_units,
       count(*) - spring_units - summer_units - fall_units - winter_units AS other_units,
       count(*) / sum(count(*)) OVER (PARTITION BY category, size) AS color_share
FROM fact_purchases JOIN dim_products USING (product_id)
GROUP BY category, size, color
