WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
ordered AS (
    SELECT *, row_number() OVER days AS n, lag(snap_date) OVER days AS prev_date,
           lead(snap_date) OVER days AS next_date
    FROM snapshots WINDOW days AS (PARTITION BY schema_name, table_name ORDER BY snap_date)
),
counted AS (
    SELECT snap_date, schema_name, table_name, line, count(*) AS copies FROM snapshot_lines GROUP BY ALL
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY schema_name, table_name, line, copies ORDER BY n) AS island
    FROM counted JOIN ordered USING (snap_date, schema_name, table_name)
)
SELECT schema_name, table_name, line, min(snap_date) AS valid_from,
       last(next_date ORDER BY n) AS valid_to, copies
FROM islands GROUP BY schema_name, table_name, line, copies, island
