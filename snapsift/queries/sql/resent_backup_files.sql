WITH files AS (
    SELECT snap_date, schema_name, table_name, file_name, count(*) AS n_rows, min(arrived_at) AS arrived_at,
           list(line ORDER BY line) AS lines
    FROM snapshot_lines GROUP BY snap_date, schema_name, table_name, file_name
)
SELECT snap_date, schema_name, table_name, file_name,
       first_value(file_name) OVER (PARTITION BY snap_date, schema_name, table_name, lines
                                    ORDER BY arrived_at, file_name) AS original_file,
       n_rows
FROM files QUALIFY file_name <> original_file
