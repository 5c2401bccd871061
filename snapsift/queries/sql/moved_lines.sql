WITH day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
departures AS (
    SELECT * FROM day_before EXCEPT SELECT snap_date, schema_name, table_name, line FROM snapshot_lines
)
SELECT snap_date, line, a.schema_name AS from_schema, a.table_name AS from_table,
       b.schema_name AS to_schema, b.table_name AS to_table
FROM departures a JOIN (SELECT DISTINCT * FROM new_lines) b USING (snap_date, line)
WHERE contains(line, '|')
