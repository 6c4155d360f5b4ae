SELECT grouping(category, season, gender)::INT AS total_level, category, season, gender,
       sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (previous_purchases > 0) / greatest(customers, 1) AS repeat_purchase_rate,
       coalesce(sum(purchase_amount) FILTER (discount_applied) / sum(purchase_amount), 0) AS promo_sales_ratio,
       avg((review_rating >= 4)::INT - (review_rating <= 3)::INT) AS nps_proxy
FROM (${sources/purchase_details})
GROUP BY CUBE (category, season, gender)
HAVING count(*) > 0
