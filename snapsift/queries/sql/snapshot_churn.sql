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
facts AS (
    SELECT snap_date, schema_name, table_name, line, 'curr' AS fact FROM snapshot_lines
    UNION ALL SELECT *, 'prev' FROM day_before
    UNION ALL SELECT *, 'new' FROM new_lines
    UNION ALL SELECT *, 'removed' FROM day_before ANTI JOIN snapshot_lines USING (snap_date, schema_name, table_name, line)
)
SELECT snap_date, schema_name, table_name,
       count(*) FILTER (fact = 'curr') AS n_rows, count(*) FILTER (fact = 'prev') AS n_prev_rows,
       count(*) FILTER (fact = 'new') AS n_new_rows, count(*) FILTER (fact = 'removed') AS n_removed_rows,
       coalesce(sum(strlen(line) + 1) FILTER (fact = 'curr'), 0)::BIGINT AS n_bytes,
       coalesce(sum(strlen(line) + 1) FILTER (fact = 'new'), 0)::BIGINT AS n_new_bytes,
       n_new_bytes / nullif(n_bytes, 0) AS delta_share
FROM consecutive LEFT JOIN facts USING (snap_date, schema_name, table_name)
GROUP BY snap_date, schema_name, table_name
