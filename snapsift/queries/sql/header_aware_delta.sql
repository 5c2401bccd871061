WITH named AS (
    SELECT snap_date, schema_name, table_name, line,
           string_split(line, '|') AS vals, string_split(header_line, '|') AS names
    FROM snapshot_lines JOIN snapshot_headers USING (snap_date, schema_name, table_name)
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
pairs AS (
    SELECT c.snap_date, schema_name, table_name,
           [n FOR n IN string_split(c.header_line, '|')
              IF n <> 'updated_at' AND list_contains(string_split(p.header_line, '|'), n)] AS compared
    FROM snapshot_headers c JOIN snapshot_headers p USING (schema_name, table_name)
    WHERE p.snap_date = c.snap_date - 1
),
later AS (
    SELECT *, len(vals) = len(names) AS fits, [vals[list_position(names, n)] FOR n IN compared] AS picked
    FROM named JOIN pairs USING (snap_date, schema_name, table_name)
),
earlier AS (
    SELECT *, [vals[list_position(names, n)] FOR n IN compared] AS picked
    FROM (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM named WHERE len(vals) = len(names))
    JOIN pairs USING (snap_date, schema_name, table_name)
)
SELECT snap_date, schema_name, table_name, line
FROM (SELECT * FROM later WHERE fits) ANTI JOIN earlier USING (snap_date, schema_name, table_name, picked)
UNION ALL
SELECT snap_date, schema_name, table_name, line
FROM (SELECT * FROM later WHERE NOT fits) ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
