WITH winners AS (
    SELECT purchase_id, round(purchase_amount, 2) AS amount, round(review_rating, 2) AS rating
    FROM staged_purchases
    WHERE amount BETWEEN 0.01 AND 99999999.99 AND rating BETWEEN 1 AND 5
    QUALIFY stage_row = max(stage_row) OVER (PARTITION BY purchase_id)
),
changes AS (
    SELECT purchase_id, amount::DECIMAL(10, 2), rating::DECIMAL(3, 2), review_rating_imputed AND rating = review_rating,
           TRY_CAST(amount * (previous_purchases::BIGINT + 1) AS DECIMAL(12, 2)),
           TRY_CAST(sign(purchase_frequency_days)
                    * (((amount * 100)::BIGINT * 730 // nullif(abs(purchase_frequency_days::BIGINT), 0) + 1) // 2)
                    * 0.01 AS DECIMAL(12, 2)),
           CASE WHEN rating <= 3 THEN 'Detractor' WHEN rating <= 4 THEN 'Passive' ELSE 'Promoter' END
    FROM fact_purchases JOIN winners USING (purchase_id)
    WHERE amount <> purchase_amount OR rating <> review_rating
)
SELECT purchase_id, purchase_amount, review_rating, review_rating_imputed, estimated_clv, estimated_annual_spend,
       sentiment_class, false AS corrected
FROM fact_purchases ANTI JOIN changes USING (purchase_id)
UNION ALL SELECT *, true FROM changes
