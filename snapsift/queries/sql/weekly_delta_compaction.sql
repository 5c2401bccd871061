WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
consecutive AS (
    SELECT * FROM snapshots
    INTERSECT SELECT snap_date + 1, schema_name, table_name FROM snapshots
),
counted AS (
    SELECT snap_date, schema_name, table_name, line, count(*) AS copies FROM snapshot_lines GROUP BY ALL
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
published AS (
    SELECT schema_name, table_name, date_trunc('week', snap_date)::DATE AS week_start, line,
           min(snap_date) AS first_date, count(DISTINCT snap_date) AS n_deltas
    FROM new_lines SEMI JOIN consecutive USING (snap_date, schema_name, table_name) GROUP BY ALL
),
closing AS (
    SELECT schema_name, table_name, date_trunc('week', s.snap_date)::DATE AS week_start,
           max(s.snap_date) AS snap_date
    FROM snapshots s GROUP BY ALL
)
SELECT schema_name, table_name, week_start, line, first_date, n_deltas, coalesce(copies, 0) AS final_copies
FROM published JOIN closing USING (schema_name, table_name, week_start)
LEFT JOIN counted USING (snap_date, schema_name, table_name, line)
