SELECT location_name, season, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT customer_id) FILTER (previous_purchases > 0) AS repeat_customers,
       repeat_customers / greatest(total_customers, 1) AS repeat_purchase_rate
FROM fact_purchases LEFT JOIN dim_locations USING (location_id)
GROUP BY location_name, season
