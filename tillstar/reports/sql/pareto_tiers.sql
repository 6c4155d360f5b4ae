WITH spend AS (SELECT customer_id, sum((purchase_amount * 100)::BIGINT) AS cents FROM fact_purchases GROUP BY ALL)
${reports/tier_totals}
