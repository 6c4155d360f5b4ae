WITH steps AS (
    SELECT *, epoch_us(purchased_at) - lag(epoch_us(purchased_at)) OVER earlier AS microseconds
    FROM (${reports/dated_sales})
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY purchased_at)
),
customers AS (
    SELECT MAP {'Weekly': 7, 'Bi-Weekly': 14, 'Fortnightly': 14, 'Monthly': 30, 'Quarterly': 90, 'Every 3 Months': 90,
                'Annually': 365}[last(frequency_of_purchases ORDER BY event_id)] AS stated_days,
           avg(microseconds) / 86400e6 AS gap
    FROM steps
    GROUP BY customer_id
)
SELECT stated_days, count(*) AS customers, count(gap) AS returning_customers, avg(gap) AS observed_days,
       avg((gap BETWEEN stated_days / 2 AND stated_days * 2)::INT) AS share_as_stated
FROM customers
GROUP BY stated_days
