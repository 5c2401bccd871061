WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
tables AS (
    SELECT schema_name, table_name,
           CASE WHEN NOT bool_or(snap_date = DATE '2024-03-05') THEN 'missing_curr'
                WHEN NOT bool_or(snap_date = DATE '2024-03-04') THEN 'missing_prev'
                ELSE 'ready' END AS status
    FROM snapshots GROUP BY ALL
),
sizes AS (
    SELECT schema_name, table_name, count(*) AS n_rows, count(DISTINCT line) AS n_keys
    FROM (SELECT * FROM snapshot_lines WHERE snap_date = DATE '2024-03-05')
    ANTI JOIN (SELECT * FROM snapshot_lines WHERE snap_date = DATE '2024-03-04') USING (schema_name, table_name, line)
    GROUP BY ALL
)
SELECT tables.*,
       if(status = 'ready', coalesce(n_rows, 0), NULL) AS n_new_rows,
       if(status = 'ready', coalesce(n_keys, 0), NULL) AS n_new_keys
FROM tables LEFT JOIN sizes USING (schema_name, table_name)
