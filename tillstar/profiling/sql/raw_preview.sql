SELECT * FROM raw_purchases ORDER BY source_row LIMIT 5
