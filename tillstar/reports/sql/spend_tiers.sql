-- The rows of a relation named spend (customer_id, cents), with their percentile and tier.
SELECT *, percent_rank() OVER (ORDER BY cents DESC) AS share_above,
       CASE WHEN share_above <= 0.2 THEN 'Top 20% (High Value Customers)'
            WHEN share_above <= 0.5 THEN 'Mid 20%-50% (Core Customers)'
            ELSE 'Bottom 50% (Long Tail Customers)' END AS customer_tier
FROM spend
