-- The non-empty archived lines, split into unquoted fields, each with its file's normalised header names.
WITH split AS (
    SELECT file_name, line_id, line_text,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
),
headers AS (
    SELECT file_name,
           [regexp_replace(regexp_replace(replace(lower(trim(field)), ' ', '_'), '[()]', '', 'g'),
                           '^purchase_amount_usd$', 'purchase_amount')
            FOR field IN fields] AS names
    FROM split
    WHERE is_header
)
SELECT file_name, line_id, is_header, names, len(fields) > len(names) AS has_surplus,
       [CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             THEN field END
        FOR field IN fields] AS cells
FROM split JOIN headers USING (file_name)
WHERE is_header OR line_text <> ''
