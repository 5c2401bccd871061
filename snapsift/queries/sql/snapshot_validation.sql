WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
sizes AS (
    SELECT snap_date, schema_name, table_name, count(line) AS n_rows, count(line) - count(DISTINCT line) AS n_repeats,
           if(header_line IS NULL, NULL,
              count(*) FILTER (len(string_split(line, '|')) <> len(string_split(header_line, '|')))) AS n_malformed
    FROM snapshots
    LEFT JOIN snapshot_headers USING (snap_date, schema_name, table_name)
    LEFT JOIN snapshot_lines USING (snap_date, schema_name, table_name)
    GROUP BY snap_date, schema_name, table_name, header_line
),
clashes AS (
    SELECT snap_date, schema_name, table_name, count(*) AS n_clashes FROM (
        SELECT snap_date, schema_name, table_name FROM snapshot_lines WHERE instr(line, '|') > 1
        GROUP BY snap_date, schema_name, table_name, split_part(line, '|', 1) HAVING count(DISTINCT line) > 1
    ) GROUP BY ALL
),
earlier AS (
    SELECT snap_date, schema_name, table_name, count(*) AS n_before FROM day_before GROUP BY ALL
)
SELECT snap_date, schema_name, table_name, n_rows, n_repeats, n_malformed, coalesce(n_clashes, 0) AS n_key_clashes,
       CASE WHEN n_malformed IS NULL THEN 'no_header'
            WHEN n_rows = 0 THEN 'empty'
            WHEN n_malformed > 0.05 * n_rows THEN 'malformed'
            WHEN n_rows < 0.5 * n_before OR n_rows > 1.5 * n_before THEN 'size_jump'
            ELSE 'ok' END AS verdict
FROM sizes
LEFT JOIN clashes USING (snap_date, schema_name, table_name)
LEFT JOIN earlier USING (snap_date, schema_name, table_name)
