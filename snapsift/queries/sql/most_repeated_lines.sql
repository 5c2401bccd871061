WITH counted AS (
    SELECT snap_date, schema_name, table_name, line, count(*) AS copies FROM snapshot_lines GROUP BY ALL
)
SELECT snap_date, schema_name, table_name,
       row_number() OVER (PARTITION BY snap_date, schema_name, table_name ORDER BY copies DESC, line)::INT AS place,
       line, copies, copies / sum(copies) OVER (PARTITION BY snap_date, schema_name, table_name) AS row_share
FROM counted QUALIFY place <= 10 AND copies >= 2
