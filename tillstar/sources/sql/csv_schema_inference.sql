WITH lines AS (${sources/csv_fields}),
headers AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
    FROM lines
    WHERE is_header
),
observed AS (
    SELECT headers.*, line_id, cells[column_position] AS cell
    FROM headers LEFT JOIN (SELECT * FROM lines WHERE NOT is_header AND NOT has_surplus) USING (file_name)
)
SELECT file_name, column_position, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(cell) AS value_count,
       count(line_id) - count(cell) AS missing_count
FROM observed
GROUP BY ALL
