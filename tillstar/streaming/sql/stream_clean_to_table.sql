WITH given AS (
    SELECT category, review_rating::DOUBLE AS rating
    FROM fact_purchases LEFT JOIN dim_products USING (product_id)
    WHERE NOT review_rating_imputed
),
purchases AS (SELECT DISTINCT *, event_id AS source_row FROM purchase_feed)
SELECT event_id,
       CASE WHEN purchase_amount <= 0 THEN 'bad_amount'
            WHEN purchases.review_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            ELSE 'accepted' END AS outcome,
       customer_id, purchase_amount,
       coalesce(purchases.review_rating, middle, (SELECT median(rating) FROM given)) AS review_rating,
       purchases.review_rating IS NULL AS review_rating_imputed,
       CASE discount_applied WHEN 'Yes' THEN true WHEN 'No' THEN false END AS discount_applied,
       purchase_frequency_days, estimated_clv, loyalty_segment
FROM purchases
JOIN (${preparation/derived_features}) USING (source_row)
LEFT JOIN (SELECT category, median(rating) AS middle FROM given GROUP BY ALL) USING (category)
