WITH cells AS (
    SELECT gender, season, category, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS order_count,
           avg(purchase_amount) AS aov,
           coalesce(sum(purchase_amount) FILTER (discount_applied) / sum(purchase_amount), 0) AS promo_sales_ratio,
           sum(estimated_clv)::DECIMAL(22, 2) AS total_clv, avg(estimated_clv) AS average_clv,
           count(DISTINCT customer_id) FILTER (previous_purchases > 0) / greatest(count(DISTINCT customer_id), 1)
               AS repeat_purchase_rate,
           avg((review_rating >= 4)::INT - (review_rating <= 3)::INT) AS nps_proxy,
           max(purchase_id) AS purchase_id
    FROM (${sources/purchase_details})
    GROUP BY ALL
)
SELECT cells.* EXCLUDE purchase_id, running_total_sales, aov_moving_average,
       (rank() OVER (PARTITION BY gender, cells.season ORDER BY total_revenue DESC))::INT AS category_sales_rank,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS sales_status,
       concat('Executive Financial Summary - ', gender, ' | Season: ', cells.season) AS executive_title
FROM cells
JOIN (${measures/running_total_sales}) USING (purchase_id)
JOIN (${measures/aov_moving_average}) USING (purchase_id)
