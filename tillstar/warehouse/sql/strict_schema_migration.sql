WITH judged AS (
    SELECT fact_purchases.*,
           CASE WHEN purchase_frequency_days <= 0
                    OR previous_purchases < 0 OR estimated_clv < 0 OR estimated_annual_spend < 0
                THEN 'out_of_range'
                WHEN season NOT IN ('Spring', 'Summer', 'Fall', 'Winter')
                    OR sentiment_class NOT IN ('Detractor', 'Passive', 'Promoter')
                    OR loyalty_segment NOT IN ('New', 'Regular', 'Loyal', 'Brand Advocate')
                THEN 'bad_label'
                WHEN age NOT BETWEEN 18 AND 120 OR gender NOT IN ('Male', 'Female', 'Non-Binary', 'Other')
                THEN 'customer_refused'
                ELSE 'loaded' END AS outcome
    FROM fact_purchases LEFT JOIN dim_customers USING (customer_id)
),
locations AS (SELECT location_id, min(location_id) OVER (PARTITION BY location_name) AS kept FROM dim_locations),
shipping AS (SELECT shipping_id, min(shipping_id) OVER (PARTITION BY shipping_type) AS kept FROM dim_shipping),
payment AS (SELECT payment_id, min(payment_id) OVER (PARTITION BY payment_method) AS kept FROM dim_payment)
SELECT purchase_id, outcome, customer_id,
       CASE WHEN outcome = 'loaded' THEN locations.kept ELSE location_id END AS location_id,
       CASE WHEN outcome = 'loaded' THEN shipping.kept ELSE shipping_id END AS shipping_id,
       CASE WHEN outcome = 'loaded' THEN payment.kept ELSE payment_id END AS payment_id,
       purchase_amount
FROM judged
LEFT JOIN locations USING (location_id)
LEFT JOIN shipping USING (shipping_id)
LEFT JOIN payment USING (payment_id)
