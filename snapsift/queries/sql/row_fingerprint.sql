WITH curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
)
SELECT line, sha256(line) AS fp FROM curr
