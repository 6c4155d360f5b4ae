WITH winners AS (
    SELECT * EXCLUDE stage_row
    FROM staged_customers
    WHERE COLUMNS(*) IS NOT NULL AND age >= 18 AND length(age_group) <= 50 AND length(gender) <= 20
    QUALIFY stage_row = max(stage_row) OVER (PARTITION BY customer_id)
),
changes AS (FROM winners EXCEPT FROM dim_customers)
SELECT *, 'unchanged' AS merge_action FROM dim_customers ANTI JOIN changes USING (customer_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN dim_customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN dim_customers USING (customer_id)
