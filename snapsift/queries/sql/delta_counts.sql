WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
),
delta AS (
    SELECT * FROM curr ANTI JOIN prev USING (line)
)
SELECT count(*) AS n_new_rows, count(DISTINCT line) AS n_new_keys FROM delta
