WITH present AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE source_row)) FROM raw_purchases)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
)
SELECT column_name, cid::INT AS column_position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       non_null_count, (SELECT count(*) FROM raw_purchases) - non_null_count AS null_count
FROM present JOIN pragma_table_info('raw_purchases') ON name = column_name
