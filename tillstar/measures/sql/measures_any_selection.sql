WITH in_season AS (FROM (${sources/purchase_details}) WHERE season IN ('Fall', 'Winter')),
running AS (
    SELECT purchase_id, sum(purchase_amount) OVER (ORDER BY purchase_id) AS so_far
    FROM in_season
    WHERE category IN ('Coats', 'Knitwear', 'Shoes')
),
cells AS (
    SELECT age_group, category, discount_applied, sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue,
           count(*) AS order_count, avg(purchase_amount) AS aov,
           coalesce(sum(sum(purchase_amount) FILTER (discount_applied)) OVER (PARTITION BY age_group, category)
                    / sum(purchase_amount), 0) AS promo_sales_ratio,
           sum(estimated_clv)::DECIMAL(22, 2) AS total_clv, avg(estimated_clv) AS average_clv,
           count(DISTINCT customer_id) FILTER (previous_purchases > 0) / greatest(count(DISTINCT customer_id), 1)
               AS repeat_purchase_rate,
           avg((review_rating >= 4)::INT - (review_rating <= 3)::INT) AS nps_proxy,
           max(purchase_id) AS purchase_id,
           rank() OVER (PARTITION BY age_group, discount_applied ORDER BY sum(purchase_amount) DESC) AS place,
           CASE WHEN count(DISTINCT season) = 1 THEN min(season) END AS only_season
    FROM in_season
    GROUP BY age_group, category, discount_applied
)
SELECT cells.* EXCLUDE (purchase_id, place, only_season), so_far::DECIMAL(20, 2) AS running_total_sales,
       aov_moving_average, place::INT AS category_sales_rank,
       CASE WHEN total_revenue > 50000 THEN '#107C41' ELSE '#C8102E' END AS sales_status,
       concat('Executive Financial Summary - All Genders | Season: ', only_season) AS executive_title
FROM cells JOIN running USING (purchase_id) JOIN (${measures/aov_moving_average}) USING (purchase_id)
