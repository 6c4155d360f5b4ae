-- The tier report for a relation named spend. Quotients are rounded in whole numbers, which keeps them exact.
SELECT customer_tier, count(customer_id) AS total_customers,
       (sum(cents) * 0.01)::DECIMAL(20, 2) AS total_revenue_generated,
       ((20000 * sum(cents) // sum(sum(cents)) OVER () + 1) // 2 * 0.01)::DECIMAL(5, 2) AS revenue_contribution_pct,
       ((2 * sum(cents) // count(*) + 1) // 2 * 0.01)::DECIMAL(20, 2) AS average_spend_per_customer
FROM (${reports/spend_tiers})
GROUP BY customer_tier
ORDER BY sum(cents) DESC, customer_tier
