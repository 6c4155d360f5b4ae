-- Each customer's first purchase in the CSV exports: cleaned, with its features and its ids.
WITH export AS (
    SELECT * REPLACE (review_rating::DECIMAL(18, 10) AS review_rating), review_rating IS NULL AS review_rating_imputed
    FROM (${sources/read_purchase_csv})
),
purchases AS (
    SELECT * REPLACE (filled_rating AS review_rating,
                      CASE discount_applied WHEN 'Yes' THEN true WHEN 'No' THEN false END AS discount_applied)
    FROM (${preparation/filled_ratings})
    QUALIFY source_row = min(source_row) OVER (PARTITION BY customer_id)
)
SELECT * REPLACE (round(review_rating, 2)::DECIMAL(3, 2) AS review_rating)
FROM (${plans/numbered_purchases}) JOIN (${preparation/derived_features}) USING (source_row)
