WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
filled AS (
    SELECT request_id, schema_name, table_name,
           coalesce(prev_id, strftime(submitted_at::DATE - 1, '%Y%m%d')) AS prev_id,
           coalesce(curr_id, strftime(submitted_at, '%Y%m%d')) AS curr_id
    FROM run_requests
),
dated AS (
    SELECT *, if(prev_id SIMILAR TO '[0-9]{8}', try_strptime(prev_id, '%Y%m%d')::DATE, NULL) AS prev_date,
           if(curr_id SIMILAR TO '[0-9]{8}', try_strptime(curr_id, '%Y%m%d')::DATE, NULL) AS curr_date
    FROM filled
),
sizes AS (
    SELECT request_id, count(*) AS n_rows, count(DISTINCT line) AS n_keys
    FROM dated
    JOIN (SELECT *, snap_date AS curr_date FROM snapshot_lines) USING (curr_date, schema_name, table_name)
    ANTI JOIN (SELECT *, snap_date AS prev_date FROM snapshot_lines) USING (prev_date, schema_name, table_name, line)
    GROUP BY ALL
),
answers AS (
    SELECT request_id, prev_id, curr_id,
           CASE WHEN prev_date IS NULL OR curr_date IS NULL THEN 'bad_date'
                WHEN (curr_date, schema_name, table_name) NOT IN (FROM snapshots) THEN 'missing_curr'
                WHEN (prev_date, schema_name, table_name) NOT IN (FROM snapshots) THEN 'missing_prev'
                ELSE 'done' END AS status
    FROM dated
)
SELECT answers.*,
       if(status = 'done', coalesce(n_rows, 0), NULL) AS n_new_rows,
       if(status = 'done', coalesce(n_keys, 0), NULL) AS n_new_keys
FROM answers LEFT JOIN sizes USING (request_id)
