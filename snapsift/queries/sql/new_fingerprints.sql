WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
)
SELECT sha256(line) AS fp FROM curr EXCEPT SELECT sha256(line) FROM prev
