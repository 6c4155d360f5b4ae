SELECT purchase_id, customer_id, gender,
       (ntile(4) OVER (ORDER BY purchase_frequency_days, customer_id, purchase_id))::INT AS r_score,
       (ntile(4) OVER (ORDER BY previous_purchases, customer_id, purchase_id))::INT AS f_score,
       (ntile(4) OVER (ORDER BY estimated_clv, customer_id, purchase_id))::INT AS m_score,
       concat(r_score, f_score, m_score)::INT AS rfm_combined_code
FROM fact_purchases JOIN dim_customers USING (customer_id)
