SELECT quartile_group, age_group AS fixed_group, count(*) AS row_count, min(age) AS min_age, max(age) AS max_age
FROM (${preparation/age_quartiles}) JOIN (${preparation/purchase_features}) USING (source_row)
WHERE age IS NOT NULL
GROUP BY ALL
