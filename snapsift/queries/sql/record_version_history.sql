WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
ordered AS (
    SELECT *, row_number() OVER days AS n, lag(snap_date) OVER days AS prev_date,
           lead(snap_date) OVER days AS next_date
    FROM snapshots WINDOW days AS (PARTITION BY schema_name, table_name ORDER BY snap_date)
),
records AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM snapshot_lines WHERE instr(line, '|') > 1 GROUP BY ALL
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY schema_name, table_name, line ORDER BY n) AS island
    FROM records JOIN ordered USING (snap_date, schema_name, table_name)
),
versions AS (
    SELECT schema_name, table_name, record_key, line, min(snap_date) AS valid_from,
           last(next_date ORDER BY n) AS valid_to
    FROM islands GROUP BY schema_name, table_name, record_key, line, island
)
SELECT schema_name, table_name, record_key,
       row_number() OVER (PARTITION BY schema_name, table_name, record_key ORDER BY valid_from)::INT AS version_no,
       v.line, valid_from, valid_to,
       CASE WHEN r.line IS NOT NULL THEN 'update' WHEN valid_to IS NOT NULL THEN 'delete' END AS ended_by
FROM versions v LEFT JOIN (SELECT *, snap_date AS valid_to FROM records) r
    USING (schema_name, table_name, record_key, valid_to)
