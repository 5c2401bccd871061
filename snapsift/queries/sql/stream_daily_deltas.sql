WITH day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
)
SELECT snap_date, schema_name, table_name, line, count(*) AS copies
FROM new_lines SEMI JOIN day_before USING (snap_date, schema_name, table_name) GROUP BY ALL
