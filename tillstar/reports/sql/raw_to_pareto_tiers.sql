WITH spend AS (
    SELECT customer_id, (purchase_amount * 100)::BIGINT AS cents
    FROM (${warehouse/first_rows})
    WHERE customer_id IS NOT NULL AND purchase_amount IS NOT NULL
)
${reports/tier_totals}
