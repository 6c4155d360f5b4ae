SELECT table_name, count(key) AS row_count, min(key) AS min_key, max(key) AS max_key
FROM (${sources/table_keys})
GROUP BY ALL
