WITH named AS (
    SELECT snap_date, schema_name, table_name, line,
           string_split(line, '|') AS vals, string_split(header_line, '|') AS names
    FROM snapshot_lines JOIN snapshot_headers USING (snap_date, schema_name, table_name)
),
keyed AS (
    SELECT *, vals[1] AS record_key FROM named WHERE len(vals) = len(names) AND vals[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY snap_date, schema_name, table_name, vals[1] ORDER BY line DESC) = 1
),
cells AS (
    SELECT snap_date, schema_name, table_name, record_key, unnest(names) AS column_name, unnest(vals) AS val
    FROM keyed
),
compared AS (
    SELECT schema_name, table_name, column_name, c.val <> p.val AS changed,
           count(*) FILTER (c.val <> p.val)
               OVER (PARTITION BY c.snap_date, schema_name, table_name, record_key) AS n_columns
    FROM cells c JOIN cells p USING (schema_name, table_name, record_key, column_name)
    WHERE p.snap_date = c.snap_date - 1
)
SELECT schema_name, table_name, column_name, count(*) AS n_compared,
       count(*) FILTER (changed) AS n_changed, count(*) FILTER (changed AND n_columns = 1) AS n_sole_change
FROM compared GROUP BY ALL
