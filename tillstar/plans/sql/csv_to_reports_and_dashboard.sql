-- The warehouse's table names stand here for the tables that the CSV exports give.
WITH loaded AS MATERIALIZED (${plans/csv_first_purchases}),
dim_customers AS (SELECT customer_id, gender, subscription_status = 'Yes' AS subscription_status FROM loaded),
dim_products AS (SELECT DISTINCT product_id, category FROM loaded),
dim_shipping AS (SELECT DISTINCT shipping_id, shipping_type FROM loaded),
fact_purchases AS (SELECT * EXCLUDE (gender, subscription_status, category, shipping_type) FROM loaded)
${plans/business_report_run}
