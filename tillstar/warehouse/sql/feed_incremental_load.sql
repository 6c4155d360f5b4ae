WITH events AS (
    SELECT DISTINCT event_id, customer_id, item_purchased, category, location, shipping_type, payment_method,
                    purchase_amount
    FROM purchase_feed
    WHERE batch_id NOT IN (SELECT batch_id FROM (${quality/feed_batch_gate}) WHERE verdict = 'fail')
),
matched AS (
    SELECT *,
           (SELECT min(product_id) FROM dim_products AS d
            WHERE d.item_name = e.item_purchased AND d.category = e.category) AS product,
           (SELECT min(location_id) FROM dim_locations AS d WHERE d.location_name = e.location) AS place,
           (SELECT min(shipping_id) FROM dim_shipping AS d WHERE d.shipping_type = e.shipping_type) AS shipping,
           (SELECT min(payment_id) FROM dim_payment AS d WHERE d.payment_method = e.payment_method) AS payment,
           min(event_id) OVER (PARTITION BY item_purchased, category) AS product_seen,
           min(event_id) OVER (PARTITION BY location) AS place_seen,
           min(event_id) OVER (PARTITION BY shipping_type) AS shipping_seen,
           min(event_id) OVER (PARTITION BY payment_method) AS payment_seen
    FROM (SELECT * FROM events WHERE COLUMNS(*) IS NOT NULL) AS e
)
SELECT event_id,
       (SELECT coalesce(max(purchase_id), 0) FROM fact_purchases) + row_number() OVER (ORDER BY event_id)
           AS purchase_id,
       customer_id,
       coalesce(product, (SELECT coalesce(max(product_id), 0) FROM dim_products)
                         + dense_rank() OVER (PARTITION BY product ORDER BY product_seen)) AS product_id,
       coalesce(place, (SELECT coalesce(max(location_id), 0) FROM dim_locations)
                       + dense_rank() OVER (PARTITION BY place ORDER BY place_seen)) AS location_id,
       coalesce(shipping, (SELECT coalesce(max(shipping_id), 0) FROM dim_shipping)
                          + dense_rank() OVER (PARTITION BY shipping ORDER BY shipping_seen)) AS shipping_id,
       coalesce(payment, (SELECT coalesce(max(payment_id), 0) FROM dim_payment)
                         + dense_rank() OVER (PARTITION BY payment ORDER BY payment_seen)) AS payment_id,
       purchase_amount,
       customer_id NOT IN (SELECT customer_id FROM dim_customers) AS new_customer
FROM matched
