WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
ordered AS (
    SELECT *, row_number() OVER days AS n, lag(snap_date) OVER days AS prev_date,
           lead(snap_date) OVER days AS next_date
    FROM snapshots WINDOW days AS (PARTITION BY schema_name, table_name ORDER BY snap_date)
),
bases AS (
    SELECT snap_date AS prev_date, schema_name, table_name, line FROM snapshot_lines
)
SELECT snap_date, schema_name, table_name, prev_date AS base_date, line
FROM snapshot_lines JOIN ordered USING (snap_date, schema_name, table_name)
ANTI JOIN bases USING (prev_date, schema_name, table_name, line)
WHERE prev_date < snap_date - 1
