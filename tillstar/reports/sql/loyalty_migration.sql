WITH customers AS (
    SELECT first(loyalty_segment ORDER BY purchase_id) AS first_segment,
           last(loyalty_segment ORDER BY purchase_id) AS latest_segment, sum(purchase_amount) AS spend
    FROM fact_purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) > 1
)
SELECT first_segment, latest_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY first_segment) AS share_of_first_segment,
       sum(spend)::DECIMAL(20, 2) AS total_spend
FROM customers
GROUP BY first_segment, latest_segment
