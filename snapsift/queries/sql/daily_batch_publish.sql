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
listed AS (
    SELECT DISTINCT table_label, DATE '2024-03-05' AS snap_date,
           split_part(table_label, '.', 1) AS schema_name, split_part(table_label, '.', 2) AS table_name
    FROM batch_tables
)
SELECT table_label,
       CASE WHEN table_label NOT SIMILAR TO '[^.]+\.[^.]+' THEN 'bad_label'
            WHEN s.table_name IS NULL THEN 'missing_curr'
            WHEN c.table_name IS NULL THEN 'missing_prev'
            ELSE 'published' END AS status,
       if(status = 'published', coalesce(n_rows, 0), NULL) AS n_new_rows,
       if(status = 'published', coalesce(n_keys, 0), NULL) AS n_new_keys,
       if(status = 'published', header_line, NULL) AS header_line
FROM listed
LEFT JOIN snapshots s USING (snap_date, schema_name, table_name)
LEFT JOIN consecutive c USING (snap_date, schema_name, table_name)
LEFT JOIN sizes USING (snap_date, schema_name, table_name)
LEFT JOIN snapshot_headers USING (snap_date, schema_name, table_name)
