SELECT item_name, category, count(*) AS order_count, count(*) FILTER (review_rating >= 4) AS promoters,
       count(*) FILTER (review_rating <= 3) AS detractors, (promoters - detractors) / order_count AS nps_proxy,
       coalesce(avg((review_rating >= 4)::INT - (review_rating <= 3)::INT) FILTER (NOT review_rating_imputed), 0)
           AS nps_given_only
FROM fact_purchases LEFT JOIN dim_products USING (product_id)
GROUP BY item_name, category
