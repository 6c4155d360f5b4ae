WITH events AS (
    SELECT DISTINCT event_id, customer_id, purchased_at, purchase_amount, age, gender,
           CASE subscription_status WHEN 'Yes' THEN true WHEN 'No' THEN false END AS subscribes
    FROM purchase_feed
    WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
), marked AS (
    SELECT *,
           row_number() OVER history = 1
               OR age IS DISTINCT FROM lag(age) OVER history
               OR gender IS DISTINCT FROM lag(gender) OVER history
               OR subscribes IS DISTINCT FROM lag(subscribes) OVER history AS is_new
    FROM events
    WINDOW history AS (PARTITION BY customer_id ORDER BY purchased_at, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY purchased_at, event_id) AS version_number
    FROM marked
)
SELECT customer_id, version_number, age, gender, subscribes AS subscription_status,
       min(purchased_at) AS valid_from,
       lead(min(purchased_at)) OVER (PARTITION BY customer_id ORDER BY version_number) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS order_count,
       coalesce(sum(purchase_amount) FILTER (purchase_amount > 0), 0)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY customer_id, version_number, age, gender, subscribes
