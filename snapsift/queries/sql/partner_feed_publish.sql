WITH snapshots AS (
    SELECT *, lag(snap_date) OVER (PARTITION BY schema_name, table_name ORDER BY snap_date) AS base_date
    FROM (
        SELECT snap_date, schema_name, table_name FROM snapshot_lines
        UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
    )
),
folders AS (
    SELECT *, 'delta' AS folder_kind, snap_date AS having_date, base_date AS lacking_date FROM snapshots
    UNION ALL SELECT *, 'removed', base_date, snap_date FROM snapshots
),
contents AS (
    SELECT folder_kind, snap_date, schema_name, table_name,
           count(*) AS n_rows, sum(strlen(line) + 1) AS n_bytes, count(DISTINCT line) AS marker
    FROM folders
    JOIN (SELECT * RENAME (snap_date AS having_date) FROM snapshot_lines) USING (having_date, schema_name, table_name)
    ANTI JOIN (SELECT * RENAME (snap_date AS lacking_date) FROM snapshot_lines)
        USING (lacking_date, schema_name, table_name, line)
    GROUP BY ALL
)
SELECT unnest(['primary', 'duplicate']) AS sink, folder_kind, snap_date, schema_name, table_name, base_date,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_bytes, 0)::BIGINT AS n_bytes, coalesce(marker, 0) AS marker, header_line
FROM folders
LEFT JOIN contents USING (folder_kind, snap_date, schema_name, table_name)
LEFT JOIN (SELECT * RENAME (snap_date AS having_date) FROM snapshot_headers) USING (having_date, schema_name, table_name)
