WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
),
delta AS (
    SELECT * FROM curr ANTI JOIN prev USING (line)
),
folder AS (
    SELECT 'data' AS kind, line FROM delta
    UNION ALL SELECT 'header', line FROM backup_curr WHERE file_name = '_HEADER_000'
    UNION ALL SELECT 'marker', count(DISTINCT line)::VARCHAR FROM delta
)
SELECT '20240305T/books/ledger' AS folder, kind, line FROM folder
UNION ALL SELECT 'books/ledger/20240305', kind, line FROM folder
