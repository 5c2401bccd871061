WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
consecutive AS (
    SELECT * FROM snapshots
    INTERSECT SELECT snap_date + 1, schema_name, table_name FROM snapshots
),
records AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM snapshot_lines WHERE instr(line, '|') > 1 GROUP BY ALL
),
sides AS (
    SELECT snap_date, schema_name, table_name, record_key, p.line AS old_line, c.line AS new_line
    FROM records c FULL JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM records) p
        USING (snap_date, schema_name, table_name, record_key)
)
SELECT snap_date, schema_name, table_name, record_key,
       CASE WHEN old_line IS NULL THEN 'insert' WHEN new_line IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       old_line, new_line
FROM sides SEMI JOIN consecutive USING (snap_date, schema_name, table_name)
WHERE old_line IS DISTINCT FROM new_line
