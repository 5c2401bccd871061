WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
)
SELECT '20240304' AS snap_id, line, sha256(line) AS fp FROM prev
UNION ALL SELECT '20240305', line, sha256(line) FROM curr
