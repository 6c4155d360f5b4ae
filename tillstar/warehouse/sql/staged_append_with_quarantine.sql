WITH judged AS (
    SELECT stage_row, purchase_id,
           CASE WHEN stage_row NOT IN (
                    SELECT stage_row FROM staged_purchases
                    WHERE COLUMNS(* EXCLUDE (customer_id, product_id, location_id, shipping_id, payment_id)) IS NOT NULL
                ) THEN 'missing_value'
                WHEN misfit_columns <> '' THEN 'too_large'
                WHEN review_rating NOT BETWEEN 1 AND 5 OR least(purchase_amount, purchase_frequency_days) <= 0
                     OR least(previous_purchases, estimated_clv, estimated_annual_spend) < 0 THEN 'out_of_range'
                WHEN season NOT IN ('Spring', 'Summer', 'Fall', 'Winter')
                     OR sentiment_class NOT IN ('Detractor', 'Passive', 'Promoter')
                     OR loyalty_segment NOT IN ('New', 'Regular', 'Loyal', 'Brand Advocate') THEN 'bad_label'
                WHEN stage_row IN (SELECT stage_row FROM (${quality/staged_orphans})) THEN 'orphan'
                WHEN purchase_id IN (SELECT purchase_id FROM fact_purchases) THEN 'duplicate_key' END AS fault
    FROM (${quality/staged_conform_types})
)
SELECT stage_row, purchase_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY purchase_id, fault ORDER BY stage_row) > 1 THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome
FROM judged
