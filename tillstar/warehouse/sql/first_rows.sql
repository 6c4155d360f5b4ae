-- Each customer's first row of the export.
SELECT * FROM raw_purchases QUALIFY source_row = min(source_row) OVER (PARTITION BY customer_id)
