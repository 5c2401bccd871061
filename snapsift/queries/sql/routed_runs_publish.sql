WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
filled AS (
    SELECT * REPLACE (
        coalesce(prev_id, strftime(submitted_at::DATE - 1, '%Y%m%d')) AS prev_id,
        coalesce(curr_id, strftime(submitted_at, '%Y%m%d')) AS curr_id
    )
    FROM run_requests
    WHERE rtrim(input_root, '/') = 's3://vault-a.example/inbound' AND output_root <> ''
),
served AS (
    FROM filled
    JOIN (SELECT *, strftime(snap_date, '%Y%m%d') AS curr_id FROM snapshots) USING (curr_id, schema_name, table_name)
    JOIN (SELECT * RENAME (snap_date AS prev_date), strftime(snap_date, '%Y%m%d') AS prev_id FROM snapshots)
        USING (prev_id, schema_name, table_name)
),
writes AS (
    SELECT concat_ws('/', rtrim(output_root, '/'), curr_id || 'T', schema_name, table_name) AS folder, request_id
    FROM served
    UNION ALL
    SELECT concat_ws('/', rtrim(dup_root, '/'), schema_name, table_name, curr_id), request_id
    FROM served WHERE dup_root <> ''
),
sizes AS (
    SELECT request_id, count(*) AS n_rows, count(DISTINCT line) AS marker
    FROM served
    JOIN snapshot_lines USING (snap_date, schema_name, table_name)
    ANTI JOIN (SELECT *, snap_date AS prev_date FROM snapshot_lines) USING (prev_date, schema_name, table_name, line)
    GROUP BY ALL
)
SELECT folder, request_id, coalesce(n_rows, 0) AS n_rows, coalesce(marker, 0) AS marker, header_line
FROM (SELECT folder, max(request_id) AS request_id FROM writes GROUP BY ALL)
JOIN served USING (request_id)
LEFT JOIN sizes USING (request_id)
LEFT JOIN snapshot_headers USING (snap_date, schema_name, table_name)
