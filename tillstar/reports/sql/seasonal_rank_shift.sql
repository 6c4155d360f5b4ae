WITH standings AS (
    SELECT season, category, sum(purchase_amount)::DECIMAL(20, 2) AS revenue,
           (dense_rank() OVER (PARTITION BY season ORDER BY sum(purchase_amount) DESC))::INT AS place
    FROM fact_purchases JOIN dim_products USING (product_id)
    GROUP BY season, category
)
SELECT season, category, revenue AS current_season_revenue, place AS seasonal_rank,
       lag(place::VARCHAR, 1, 'N/A (First Season)') OVER calendar AS previous_season_rank,
       CASE sign(place - lag(place) OVER calendar)
            WHEN -1 THEN 'Rank Up (Growth Trend)' WHEN 1 THEN 'Rank Down (Decline Trend)' WHEN 0 THEN 'Neutral'
            ELSE 'N/A' END AS rank_momentum,
       (revenue - lag(revenue, 1, revenue) OVER calendar)::DECIMAL(21, 2) AS revenue_variance
FROM standings
WINDOW calendar AS (
    PARTITION BY category ORDER BY list_position(['Spring', 'Summer', 'Fall', 'Winter'], season) NULLS LAST, season
)
ORDER BY season, place, category
