WITH purchases AS (
    SELECT estimated_clv IS DISTINCT FROM purchase_amount * (previous_purchases::BIGINT + 1) AS estimated_clv,
           estimated_annual_spend IS DISTINCT FROM sign(purchase_frequency_days) * 0.01
               * (((purchase_amount * 100)::BIGINT * 730 // nullif(abs(purchase_frequency_days::BIGINT), 0) + 1) // 2)
               AS estimated_annual_spend,
           sentiment_class <> CASE WHEN review_rating <= 3 THEN 'Detractor'
                                   WHEN review_rating <= 4 THEN 'Passive'
                                   ELSE 'Promoter' END AS sentiment_class,
           nullif(loyalty_segment, 'nan') IS DISTINCT FROM
               CASE WHEN previous_purchases BETWEEN 0 AND 4 THEN 'New'
                    WHEN previous_purchases BETWEEN 5 AND 14 THEN 'Regular'
                    WHEN previous_purchases BETWEEN 15 AND 29 THEN 'Loyal'
                    WHEN previous_purchases BETWEEN 30 AND 100 THEN 'Brand Advocate' END AS loyalty_segment
    FROM fact_purchases
)
SELECT 'fact_purchases' AS table_name, column_name, (SELECT count(*) FROM purchases) AS checked_rows, mismatches
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM purchases)
    ON COLUMNS(*) INTO NAME column_name VALUE mismatches
)
UNION ALL
SELECT 'dim_customers', 'age_group', count(*),
       count(*) FILTER (age_group <> CASE WHEN age <= 25 THEN 'Young Adult'
                                          WHEN age <= 40 THEN 'Adult'
                                          WHEN age <= 60 THEN 'Middle-aged'
                                          ELSE 'Senior' END)
FROM dim_customers
