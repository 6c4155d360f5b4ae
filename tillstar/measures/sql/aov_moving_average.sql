SELECT purchase_id, (count(*) OVER span)::INT AS orders_in_span, avg(purchase_amount) OVER span AS aov_moving_average
FROM fact_purchases
WINDOW span AS (ORDER BY purchase_id RANGE BETWEEN 100 PRECEDING AND CURRENT ROW)
