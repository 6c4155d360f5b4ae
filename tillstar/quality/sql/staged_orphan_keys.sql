SELECT column_name, missing_id, count(*) AS staged_rows, min(stage_row) AS first_stage_row
FROM (${quality/staged_orphans})
GROUP BY ALL
