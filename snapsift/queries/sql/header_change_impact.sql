WITH changes AS (
    SELECT snap_date, schema_name, table_name, string_split(header_line, '|') AS names,
           lag(snap_date) OVER days AS prev_date, lag(string_split(header_line, '|')) OVER days AS old_names
    FROM snapshot_headers WINDOW days AS (PARTITION BY schema_name, table_name ORDER BY snap_date)
    QUALIFY header_line <> lag(header_line) OVER days
),
earlier AS (
    SELECT DISTINCT snap_date AS prev_date, schema_name, table_name, line, true AS known FROM snapshot_lines
)
SELECT snap_date, schema_name, table_name, prev_date,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN old_names], '|'), '') AS added,
       coalesce(array_to_string([n FOR n IN old_names IF n NOT IN names], '|'), '') AS dropped,
       [n FOR n IN names IF n IN old_names] <> [n FOR n IN old_names IF n IN names] AS reordered,
       count(line) AS n_rows, count(line) FILTER (known IS NULL) AS n_new_rows
FROM changes
LEFT JOIN snapshot_lines USING (snap_date, schema_name, table_name)
LEFT JOIN earlier USING (prev_date, schema_name, table_name, line)
GROUP BY snap_date, schema_name, table_name, prev_date, names, old_names
