WITH records AS (
    SELECT snap_date, schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM snapshot_lines WHERE instr(line, '|') > 1 GROUP BY ALL
),
mirror AS (
    SELECT schema_name, table_name, split_part(line, '|', 1) AS record_key, max(line) AS line
    FROM mirror_rows WHERE instr(line, '|') > 1 GROUP BY ALL
)
SELECT schema_name, table_name, record_key, line, snap_date AS last_seen
FROM (FROM records UNION ALL BY NAME FROM mirror)
QUALIFY row_number() OVER (
    PARTITION BY schema_name, table_name, record_key ORDER BY snap_date DESC NULLS LAST, line DESC
) = 1
