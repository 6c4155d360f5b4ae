-- The rows of a relation named scored, with the first segment that their three scores fit.
SELECT *,
       CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions (Frequent, Loyal, High Spend)'
            WHEN r_score >= 2 AND f_score >= 3 AND m_score >= 2 THEN 'Loyal Customers (Regular, Moderate-High Spend)'
            WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising (Recent Buyers, Low Frequency)'
            WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At-Risk Value (High Value but Inactive)'
            WHEN r_score <= 1 AND f_score <= 2 THEN 'Lost Customers (Infrequent, Low Spend)'
            ELSE 'Needs Attention (Average/Mixed Profile)' END AS customer_segment
FROM scored
