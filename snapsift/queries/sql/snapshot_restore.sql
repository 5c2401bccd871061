WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
latest AS (
    SELECT max(s.snap_date) AS snap_date, schema_name, table_name
    FROM snapshots s WHERE s.snap_date <= DATE '2024-03-04' GROUP BY ALL
)
SELECT schema_name, table_name, snap_date AS restored_date, line
FROM snapshot_lines JOIN latest USING (snap_date, schema_name, table_name)
