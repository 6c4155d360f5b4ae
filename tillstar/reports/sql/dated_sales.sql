-- Each event of the feed once, if it has a customer, a purchase time and an amount above 0.
SELECT DISTINCT * FROM purchase_feed WHERE purchase_amount > 0 AND customer_id IS NOT NULL AND purchased_at IS NOT NULL
