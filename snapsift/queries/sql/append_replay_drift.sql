WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
truth AS (
    SELECT snap_date, schema_name, table_name, line FROM snapshot_lines
),
held AS (
    SELECT s.snap_date, schema_name, table_name, line
    FROM snapshots s JOIN new_lines n USING (schema_name, table_name) WHERE n.snap_date <= s.snap_date
),
facts AS (
    SELECT *, 'row' AS fact FROM truth
    UNION ALL SELECT *, 'held' FROM held
    UNION ALL SELECT *, 'surplus' FROM (FROM held EXCEPT ALL FROM truth)
    UNION ALL SELECT *, 'lacking' FROM (FROM truth EXCEPT ALL FROM held)
)
SELECT snap_date, schema_name, table_name,
       count(*) FILTER (fact = 'row') AS n_rows, count(*) FILTER (fact = 'held') AS n_held,
       count(*) FILTER (fact = 'surplus') AS n_surplus, count(*) FILTER (fact = 'lacking') AS n_lacking
FROM snapshots LEFT JOIN facts USING (snap_date, schema_name, table_name) GROUP BY ALL
