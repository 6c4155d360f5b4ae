WITH sales AS (
    SELECT location_name, payment_method, count(*) AS order_count, sum((purchase_amount * 100)::BIGINT) AS cents
    FROM fact_purchases JOIN dim_locations USING (location_id) JOIN dim_payment USING (payment_id)
    GROUP BY ALL
)
SELECT location_name, payment_method, order_count, (cents * 0.01)::DECIMAL(20, 2) AS revenue,
       ((20000 * cents // sum(cents) OVER (PARTITION BY location_name) + 1) // 2 * 0.01)::DECIMAL(5, 2)
           AS location_share_pct,
       ((20000 * cents // sum(cents) OVER (PARTITION BY payment_method) + 1) // 2 * 0.01)::DECIMAL(5, 2)
           AS method_share_pct
FROM sales
