WITH RECURSIVE records AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM snapshot_lines WHERE instr(line, '|') > 1 GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (snap_date + 1 AS snap_date) FROM records
),
vanished AS (
    SELECT snap_date, schema_name, table_name, line[instr(line, '|') + 1:] AS rest, min(record_key) AS old_key
    FROM earlier ANTI JOIN records USING (snap_date, schema_name, table_name, record_key)
    GROUP BY ALL HAVING count(*) = 1
),
appeared AS (
    SELECT snap_date, schema_name, table_name, line[instr(line, '|') + 1:] AS rest, min(record_key) AS new_key
    FROM records ANTI JOIN earlier USING (snap_date, schema_name, table_name, record_key)
    GROUP BY ALL HAVING count(*) = 1
),
links AS (
    SELECT snap_date, schema_name, table_name, new_key, old_key
    FROM vanished JOIN appeared USING (snap_date, schema_name, table_name, rest)
),
steps AS (
    SELECT schema_name, table_name, l.snap_date AS at_date, l.old_key AS at_old_key,
           max(p.snap_date) AS to_date, arg_max(p.old_key, p.snap_date) AS to_old_key
    FROM links l JOIN links p USING (schema_name, table_name)
    WHERE p.new_key = l.old_key AND p.snap_date < l.snap_date GROUP BY ALL
),
walk AS (
    SELECT *, snap_date AS at_date, old_key AS at_old_key, 1 AS n FROM links
    UNION ALL
    SELECT snap_date, schema_name, table_name, new_key, old_key, to_date, to_old_key, n + 1
    FROM walk JOIN steps USING (schema_name, table_name, at_date, at_old_key)
)
SELECT snap_date, schema_name, table_name, new_key, old_key,
       arg_max(at_old_key, n) AS root_key, max(n)::INT AS n_links
FROM walk GROUP BY ALL
