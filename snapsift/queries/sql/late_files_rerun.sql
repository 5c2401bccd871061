WITH day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
first_run AS (
    SELECT snap_date, schema_name, table_name, line FROM snapshot_lines c
    WHERE arrived_at < snap_date + INTERVAL 1 DAY AND NOT EXISTS (
        SELECT 1 FROM snapshot_lines p
        WHERE p.schema_name = c.schema_name AND p.table_name = c.table_name AND p.line = c.line
            AND p.snap_date = c.snap_date - 1 AND p.arrived_at < c.snap_date + INTERVAL 1 DAY
    )
)
SELECT snap_date, schema_name, table_name, line,
       count(*) FILTER (is_first) AS first_copies, count(*) FILTER (NOT is_first) AS final_copies
FROM (SELECT *, true AS is_first FROM first_run UNION ALL SELECT *, false FROM new_lines)
SEMI JOIN day_before USING (snap_date, schema_name, table_name)
GROUP BY ALL HAVING first_copies <> final_copies
