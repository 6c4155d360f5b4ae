SELECT loyalty_segment, discount_applied, orders AS total_orders,
       ((2 * cents // orders + 1) // 2 * 0.01)::DECIMAL(10, 2) AS average_order_value,
       (cents * 0.01)::DECIMAL(20, 2) AS total_revenue,
       (sign(net) * ((20000 * abs(net) // orders + 1) // 2) * 0.01)::DECIMAL(5, 2) AS nps_proxy_pct
FROM (
    SELECT loyalty_segment, discount_applied, count(*) AS orders, sum((purchase_amount * 100)::BIGINT) AS cents,
           count(*) FILTER (review_rating >= 4) - count(*) FILTER (review_rating <= 3) AS net
    FROM fact_purchases
    GROUP BY ALL
)
ORDER BY loyalty_segment, discount_applied
