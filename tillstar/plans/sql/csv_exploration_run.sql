WITH export AS MATERIALIZED (SELECT * EXCLUDE (source_row, file_name) FROM (${sources/read_purchase_csv})),
-- Only whether a value is null matters here, so the two added columns just need the right nulls.
flat AS (
    SELECT * EXCLUDE (promo_code_used, category_median, by_category, overall_median, filled_rating)
             REPLACE (by_category AS review_rating),
           age AS age_group,
           list_position(['Weekly', 'Bi-Weekly', 'Fortnightly', 'Monthly', 'Quarterly', 'Every 3 Months', 'Annually'],
                         coalesce(frequency_of_purchases, '')) AS purchase_frequency_days
    FROM (${preparation/filled_ratings})
)
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM export) ON COLUMNS(*) INTO NAME column_name VALUE missing_before
)
FULL JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flat) ON COLUMNS(*) INTO NAME column_name VALUE missing_after
) USING (column_name)
UNION ALL
-- Columns that only some files have are carried over unchanged.
SELECT name, count(*) - count(cells[list_position(names, name)]) AS missing, missing
FROM (SELECT DISTINCT unnest(names) AS name FROM (${sources/csv_fields})), (${sources/csv_fields})
WHERE NOT is_header AND NOT has_surplus AND name NOT IN (SELECT column_name FROM (DESCRIBE raw_purchases))
GROUP BY name
