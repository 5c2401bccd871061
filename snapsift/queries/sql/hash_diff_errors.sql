WITH parsed AS (
    SELECT snap_date, schema_name, table_name,
           CASE WHEN contains(framed, '^') THEN regexp_extract(framed, '(?s)^(.*)\^', 1) ELSE framed END AS line,
           TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) AS old_hash
    FROM hashed_dumps
),
valid AS (
    SELECT * FROM parsed WHERE old_hash IS NOT NULL
),
valid_before AS (
    SELECT * REPLACE (snap_date + 1 AS snap_date) FROM valid
)
SELECT snap_date, schema_name, table_name, line, old_hash, 'lost' AS error_kind, count(*) AS copies
FROM valid
SEMI JOIN valid_before a USING (snap_date, schema_name, table_name, old_hash)
ANTI JOIN valid_before b USING (snap_date, schema_name, table_name, line)
GROUP BY ALL
UNION ALL
SELECT snap_date, schema_name, table_name, line, old_hash, 'spurious', count(*)
FROM valid
SEMI JOIN valid_before a USING (snap_date, schema_name, table_name, line)
ANTI JOIN valid_before b USING (snap_date, schema_name, table_name, old_hash)
GROUP BY ALL
