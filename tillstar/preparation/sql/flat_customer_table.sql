WITH export AS (${preparation/age_quartiles})
SELECT filled.* EXCLUDE (promo_code_used, quartile_group, category_median, by_category, overall_median, filled_rating)
                REPLACE (by_category AS review_rating),
       quartile_group AS age_group,
       CASE WHEN features.purchase_frequency_days <> 30 OR frequency_of_purchases = 'Monthly'
            THEN features.purchase_frequency_days END AS purchase_frequency_days
FROM (${preparation/filled_ratings}) AS filled JOIN (${preparation/purchase_features}) AS features USING (source_row)
