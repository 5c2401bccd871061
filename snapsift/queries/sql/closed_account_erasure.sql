WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
owned AS (
    SELECT snap_date, schema_name, table_name, line, if(
        contains(line, '|'),
        nullif(string_split(line, '|')[list_position(string_split(header_line, '|'), 'account_id')], ''),
        NULL
    ) AS account
    FROM snapshot_lines LEFT JOIN snapshot_headers USING (snap_date, schema_name, table_name)
),
register AS (FROM owned WHERE schema_name = 'core' AND table_name = 'accounts' AND account IS NOT NULL),
closed AS (
    SELECT account FROM register GROUP BY ALL HAVING max(snap_date) < (SELECT max(snap_date) FROM register)
),
judged AS (
    SELECT *, coalesce(account IN (FROM closed), false) AS is_erased, was_there IS NULL AS is_new
    FROM owned LEFT JOIN (
        SELECT DISTINCT snap_date + 1 AS snap_date, schema_name, table_name, line, true AS was_there FROM snapshot_lines
    ) USING (snap_date, schema_name, table_name, line)
),
deltas AS (SELECT snap_date + 1 AS snap_date, schema_name, table_name, true AS has_delta FROM snapshots)
SELECT snap_date, schema_name, table_name,
       count(line) FILTER (is_erased) AS n_erased,
       count(line) FILTER (NOT is_erased) AS n_kept,
       if(bool_or(has_delta), count(line) FILTER (is_new AND is_erased), NULL) AS n_delta_erased,
       if(bool_or(has_delta), count(DISTINCT line) FILTER (is_new AND NOT is_erased), NULL) AS marker
FROM snapshots
LEFT JOIN deltas USING (snap_date, schema_name, table_name)
LEFT JOIN judged USING (snap_date, schema_name, table_name)
GROUP BY ALL
