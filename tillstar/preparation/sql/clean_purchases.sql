WITH export AS (FROM raw_purchases)
SELECT * EXCLUDE (promo_code_used, category_median, by_category, overall_median, filled_rating)
         REPLACE (filled_rating AS review_rating,
                  CASE subscription_status WHEN 'Yes' THEN true WHEN 'No' THEN false END AS subscription_status,
                  CASE discount_applied WHEN 'Yes' THEN true WHEN 'No' THEN false END AS discount_applied),
       filled.review_rating IS NULL AS review_rating_imputed
FROM (${preparation/filled_ratings}) AS filled
QUALIFY source_row = min(source_row) OVER (PARTITION BY customer_id)
