WITH export AS (SELECT * REPLACE (review_rating::DECIMAL(18, 10) AS review_rating) FROM raw_purchases),
purchases AS (${preparation/filled_ratings})
SELECT purchase_id, customers.* EXCLUDE age_group, product_id, item_purchased AS item_name, category, location_id,
       location AS location_name, shipping_id, shipping_type, payment_id, payment_method, season, purchase_amount,
       round(filled_rating, 2)::DECIMAL(3, 2) AS review_rating, numbered.review_rating IS NULL AS review_rating_imputed
FROM (${plans/numbered_purchases}) AS numbered
JOIN (${warehouse/customer_dimension}) AS customers ON customers.customer_id IS NOT DISTINCT FROM numbered.customer_id
