WITH valid AS (
    SELECT snap_date, schema_name, table_name, regexp_extract(framed, '(?s)^(.*)\^', 1) AS line,
           TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) AS old_hash
    FROM hashed_dumps WHERE old_hash IS NOT NULL
),
dumps AS (
    SELECT DISTINCT snap_date, schema_name, table_name FROM hashed_dumps
),
snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
folders AS (
    SELECT *, (snap_date, schema_name, table_name) IN (FROM snapshots)
              AND (snap_date - 1, schema_name, table_name) IN (FROM snapshots) AS checkable
    FROM dumps WHERE (snap_date - 1, schema_name, table_name) IN (FROM dumps)
),
published AS (
    SELECT * FROM valid
    ANTI JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM valid)
        USING (snap_date, schema_name, table_name, old_hash)
),
due AS (
    SELECT * FROM snapshot_lines
    ANTI JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM snapshot_lines)
        USING (snap_date, schema_name, table_name, line)
),
surpluses AS (
    SELECT snap_date, schema_name, table_name, line, sum(sign) AS surplus
    FROM (SELECT *, 1 AS sign FROM published UNION ALL BY NAME SELECT *, -1 AS sign FROM due) GROUP BY ALL
),
differences AS (
    SELECT snap_date, schema_name, table_name, sum(greatest(-surplus, 0)) AS lacking, sum(greatest(surplus, 0)) AS spare
    FROM surpluses GROUP BY ALL
),
markers AS (
    SELECT snap_date, schema_name, table_name, count(DISTINCT old_hash) <> count(DISTINCT line) AS miscounted
    FROM published GROUP BY ALL
)
SELECT snap_date, schema_name, table_name,
       if(checkable, coalesce(lacking, 0), NULL)::BIGINT AS n_missing,
       if(checkable, coalesce(spare, 0), NULL)::BIGINT AS n_extra,
       CASE WHEN NOT checkable THEN 'no_backup' WHEN lacking + spare > 0 THEN 'wrong_lines'
            WHEN miscounted THEN 'wrong_count' ELSE 'ok' END AS verdict
FROM folders
LEFT JOIN differences USING (snap_date, schema_name, table_name)
LEFT JOIN markers USING (snap_date, schema_name, table_name)
