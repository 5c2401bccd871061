WITH counted AS (
    SELECT string_split(line, '|') AS fields, count(*) FILTER (NOT is_curr) AS before, count(*) FILTER (is_curr) AS after
    FROM (SELECT *, false AS is_curr FROM backup_prev UNION ALL SELECT *, true FROM backup_curr)
    WHERE file_name[1] NOT IN ('_', '.')
    GROUP BY line
),
entries AS (
    SELECT fields[2] AS account_id, fields[4] AS currency, TRY_CAST(fields[3] AS DECIMAL(18, 2)) AS amount, before, after
    FROM counted
    WHERE len(fields) = 7 AND fields[3] SIMILAR TO '-?[0-9]{1,10}\.[0-9]{2}'
)
SELECT account_id, currency,
       sum(greatest(after - before, 0))::BIGINT AS n_added,
       sum(greatest(before - after, 0))::BIGINT AS n_removed,
       sum(amount * (after - before))::DECIMAL(28, 2) AS total_change,
       sum(after)::BIGINT AS n_entries,
       sum(amount * after)::DECIMAL(28, 2) AS total
FROM entries GROUP BY ALL
