SELECT customer_id, event_id, item_purchased, category, purchase_amount
FROM purchase_feed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_id) = 1
