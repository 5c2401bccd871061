WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
),
delta AS (
    SELECT * FROM curr ANTI JOIN prev USING (line)
),
judged AS (
    SELECT line, string_split(line, '|') AS f,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN f[1] NOT SIMILAR TO '[0-9]{1,18}' THEN 'entry_id'
                WHEN f[2] NOT SIMILAR TO '[0-9]{0,18}' THEN 'account_id'
                WHEN f[3] NOT SIMILAR TO '(-?[0-9]{1,10}\.[0-9]{2})?' THEN 'amount'
                WHEN f[6] <> '' AND (length(f[6]) <> 10 OR TRY_CAST(f[6] AS DATE)::VARCHAR IS DISTINCT FROM f[6])
                    THEN 'booked_on' END AS reject_reason
    FROM delta
)
SELECT line, reject_reason, v[1]::BIGINT AS entry_id, v[2]::BIGINT AS account_id, v[3]::DECIMAL(12, 2) AS amount,
       v[4] AS currency, v[5] AS state, v[6]::DATE AS booked_on, v[7] AS memo
FROM (SELECT *, if(reject_reason IS NULL, [nullif(x, '') FOR x IN f], NULL) AS v FROM judged)
