WITH fitted AS (
    SELECT *,
           CASE WHEN abs(review_rating) < 9.995 THEN round(review_rating, 2)::DECIMAL(3, 2) END AS rating,
           CASE WHEN abs(purchase_amount) < 99999999.995 THEN round(purchase_amount, 2)::DECIMAL(10, 2) END AS amount,
           CASE WHEN abs(estimated_clv) < 9999999999.995 THEN round(estimated_clv, 2)::DECIMAL(12, 2) END AS clv,
           CASE WHEN abs(estimated_annual_spend) < 9999999999.995
                THEN round(estimated_annual_spend, 2)::DECIMAL(12, 2) END AS annual
    FROM staged_purchases
)
SELECT stage_row, purchase_id, customer_id, product_id, location_id, shipping_id, payment_id, size, color, season,
       rating AS review_rating, false AS review_rating_imputed, discount_applied, amount AS purchase_amount,
       previous_purchases, purchase_frequency_days, clv AS estimated_clv, annual AS estimated_annual_spend,
       sentiment_class, loyalty_segment,
       concat_ws(',',
           CASE WHEN length(color) > 50 THEN 'color' END,
           CASE WHEN annual IS NULL AND fitted.estimated_annual_spend IS NOT NULL THEN 'estimated_annual_spend' END,
           CASE WHEN clv IS NULL AND fitted.estimated_clv IS NOT NULL THEN 'estimated_clv' END,
           CASE WHEN length(loyalty_segment) > 50 THEN 'loyalty_segment' END,
           CASE WHEN amount IS NULL AND fitted.purchase_amount IS NOT NULL THEN 'purchase_amount' END,
           CASE WHEN rating IS NULL AND fitted.review_rating IS NOT NULL THEN 'review_rating' END,
           CASE WHEN length(season) > 20 THEN 'season' END,
           CASE WHEN length(sentiment_class) > 20 THEN 'sentiment_class' END,
           CASE WHEN length(size) > 10 THEN 'size' END) AS misfit_columns
FROM fitted
