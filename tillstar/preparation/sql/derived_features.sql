-- The six features of each row of a relation named purchases.
SELECT source_row,
       CASE WHEN age <= 25 THEN 'Young Adult'
            WHEN age <= 40 THEN 'Adult'
            WHEN age <= 60 THEN 'Middle-aged'
            ELSE 'Senior' END AS age_group,
       CASE WHEN frequency_of_purchases = 'Weekly' THEN 7
            WHEN frequency_of_purchases IN ('Bi-Weekly', 'Fortnightly') THEN 14
            WHEN frequency_of_purchases IN ('Quarterly', 'Every 3 Months') THEN 90
            WHEN frequency_of_purchases = 'Annually' THEN 365
            ELSE 30 END AS purchase_frequency_days,
       (purchase_amount * (previous_purchases::BIGINT + 1))::DECIMAL(20, 2) AS estimated_clv,
       (sign(purchase_amount) * ((abs(purchase_amount * 100)::BIGINT * 730 // purchase_frequency_days + 1) // 2)
           * 0.01)::DECIMAL(12, 2) AS estimated_annual_spend,
       CASE WHEN review_rating > 5 THEN NULL
            WHEN review_rating > 4 THEN 'Promoter'
            WHEN review_rating > 3 THEN 'Passive'
            WHEN review_rating > 0 THEN 'Detractor' END AS sentiment_class,
       CASE WHEN previous_purchases BETWEEN 0 AND 4 THEN 'New'
            WHEN previous_purchases BETWEEN 5 AND 14 THEN 'Regular'
            WHEN previous_purchases BETWEEN 15 AND 29 THEN 'Loyal'
            WHEN previous_purchases BETWEEN 30 AND 100 THEN 'Brand Advocate' END AS loyalty_segment
FROM purchases
