WITH scored AS (
    SELECT customer_id,
           (ntile(4) OVER (ORDER BY purchase_frequency_days DESC, customer_id))::INT AS r_score,
           (ntile(4) OVER (ORDER BY previous_purchases, customer_id))::INT AS f_score,
           (ntile(4) OVER (ORDER BY estimated_clv, customer_id))::INT AS m_score
    FROM (FROM fact_purchases QUALIFY purchase_id = max(purchase_id) OVER (PARTITION BY customer_id))
    WHERE customer_id IS NOT NULL
)
${reports/segment_labels}
