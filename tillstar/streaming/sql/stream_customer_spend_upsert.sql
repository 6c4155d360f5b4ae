SELECT customer_id, count(*) AS order_count, sum(purchase_amount)::DECIMAL(20, 2) AS total_spend,
       count(event_id) AS feed_orders,
       first(event_id ORDER BY purchased_at DESC NULLS LAST, event_id DESC NULLS LAST) AS last_event_id
FROM (
    SELECT DISTINCT customer_id, purchase_amount, event_id, purchased_at FROM purchase_feed WHERE purchase_amount > 0
    UNION ALL SELECT customer_id, purchase_amount, NULL, NULL FROM fact_purchases
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
