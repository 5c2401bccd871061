WITH named AS (
    SELECT snap_date, schema_name, table_name, line,
           string_split(line, '|') AS vals, string_split(header_line, '|') AS names
    FROM snapshot_lines JOIN snapshot_headers USING (snap_date, schema_name, table_name)
),
day_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name, line FROM snapshot_lines
),
accounts AS (
    SELECT DISTINCT snap_date, split_part(line, '|', 1) AS account_id FROM snapshot_lines
    WHERE schema_name = 'core' AND table_name = 'accounts' AND contains(line, '|')
),
mentions AS (
    SELECT snap_date, schema_name, table_name, vals[list_position(names, 'account_id')] AS account_id,
           count(*) AS n_rows
    FROM named ANTI JOIN day_before USING (snap_date, schema_name, table_name, line)
    WHERE NOT (schema_name = 'core' AND table_name = 'accounts') AND len(vals) = len(names) AND account_id <> ''
    GROUP BY ALL
)
SELECT *, (SELECT min(snap_date) FROM accounts a WHERE a.account_id = m.account_id AND a.snap_date > m.snap_date)
    AS next_seen
FROM mentions m ANTI JOIN accounts USING (snap_date, account_id)
