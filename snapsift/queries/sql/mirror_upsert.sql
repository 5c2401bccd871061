WITH mirror AS (
    SELECT schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM mirror_rows WHERE instr(line, '|') > 1 GROUP BY ALL
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
new_lines AS (
    SELECT snap_date, schema_name, table_name, line
    FROM snapshot_lines ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
),
daily AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM new_lines WHERE instr(line, '|') > 1 AND snap_date > DATE '2024-02-21' GROUP BY ALL
),
upserts AS (
    SELECT schema_name, table_name, record_key, arg_max(line, snap_date) AS line,
           count(*) AS n_applied, max(snap_date) AS applied_date
    FROM daily GROUP BY ALL
)
SELECT schema_name, table_name, record_key, coalesce(u.line, m.line) AS line,
       coalesce(n_applied, 0) AS n_applied, applied_date
FROM mirror m FULL JOIN upserts u USING (schema_name, table_name, record_key)
