WITH sales AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${reports/dated_sales})
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM sales GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, purchased_at)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       sum(purchase_amount)::DECIMAL(20, 2) AS total_revenue, active_customers / members AS retention_rate
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, members
