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
),
dumped_before AS (
    SELECT snap_date + 1 AS snap_date, schema_name, table_name FROM hashed_dumps
)
SELECT snap_date, schema_name, table_name, line,
       count(DISTINCT old_hash) OVER (PARTITION BY snap_date, schema_name, table_name) AS n_new_keys
FROM valid
SEMI JOIN dumped_before USING (snap_date, schema_name, table_name)
ANTI JOIN valid_before USING (snap_date, schema_name, table_name, old_hash)
