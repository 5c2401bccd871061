WITH parsed AS (
    SELECT snap_date, schema_name, table_name,
           CASE WHEN contains(framed, '^') THEN regexp_extract(framed, '(?s)^(.*)\^', 1) ELSE framed END AS line,
           TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) AS old_hash
    FROM hashed_dumps
),
valid AS (
    SELECT * FROM parsed WHERE old_hash IS NOT NULL
),
backed_up AS (
    SELECT snap_date, schema_name, table_name, line FROM snapshot_lines
    WHERE snap_date IN (SELECT snap_date FROM hashed_dumps)
),
dumped AS (
    SELECT snap_date, schema_name, table_name, line FROM valid
),
facts AS (
    SELECT *, 'backup' AS fact FROM backed_up
    UNION ALL SELECT * EXCLUDE (old_hash), if(old_hash IS NULL, 'invalid', 'valid') FROM parsed
    UNION ALL SELECT *, 'missing' FROM (FROM backed_up EXCEPT ALL FROM dumped)
    UNION ALL SELECT *, 'extra' FROM (FROM dumped EXCEPT ALL FROM backed_up)
)
SELECT snap_date, schema_name, table_name,
       count(*) FILTER (fact = 'invalid') AS n_invalid,
       count(*) FILTER (fact = 'missing') AS n_missing,
       count(*) FILTER (fact = 'extra') AS n_extra,
       CASE WHEN count(*) FILTER (fact IN ('valid', 'invalid')) = 0 THEN 'no_dump'
            WHEN n_extra > 0 THEN 'stale'
            WHEN n_missing > 0 OR n_invalid > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict
FROM facts GROUP BY snap_date, schema_name, table_name
