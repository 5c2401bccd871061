WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
records AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM snapshot_lines WHERE instr(line, '|') > 1 GROUP BY ALL
),
mirror AS (
    SELECT schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM mirror_rows WHERE instr(line, '|') > 1 GROUP BY ALL
),
sides AS (
    SELECT schema_name, table_name, record_key, m.line AS held, b.line AS wanted
    FROM mirror m FULL JOIN (FROM records WHERE snap_date = DATE '2024-03-05') b
        USING (schema_name, table_name, record_key)
)
SELECT schema_name, table_name, record_key,
       CASE WHEN s.snap_date IS NULL THEN 'keep'
            WHEN held IS NULL THEN 'insert'
            WHEN wanted IS NULL THEN 'delete'
            WHEN held <> wanted THEN 'update'
            ELSE 'keep' END AS outcome,
       if(outcome = 'keep', held, wanted) AS line
FROM sides LEFT JOIN (FROM snapshots WHERE snap_date = DATE '2024-03-05') s USING (schema_name, table_name)
