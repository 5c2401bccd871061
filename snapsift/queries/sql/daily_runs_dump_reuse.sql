WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
consecutive AS (
    SELECT * FROM snapshots
    INTERSECT SELECT snap_date + 1, schema_name, table_name FROM snapshots
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
sizes AS (
    SELECT snap_date, schema_name, table_name, count(*) AS n_rows, count(DISTINCT line) AS n_keys
    FROM new_lines GROUP BY ALL
),
dumps AS (
    SELECT snap_date, schema_name, table_name, count(*) AS n_lines FROM snapshot_lines GROUP BY ALL
)
SELECT snap_date, schema_name, table_name,
       if(c.table_name IS NULL, 'missing_prev', 'published') AS status,
       coalesce(n_lines, 0) AS n_dump_rows,
       if(status = 'published', coalesce(n_rows, 0), NULL) AS n_new_rows,
       if(status = 'published', coalesce(n_keys, 0), NULL) AS n_new_keys
FROM snapshots
LEFT JOIN consecutive c USING (snap_date, schema_name, table_name)
LEFT JOIN sizes USING (snap_date, schema_name, table_name)
LEFT JOIN dumps USING (snap_date, schema_name, table_name)
