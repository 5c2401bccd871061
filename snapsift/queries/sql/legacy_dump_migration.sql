WITH parsed AS (
    SELECT snap_date, schema_name, table_name,
           CASE WHEN contains(framed, '^') THEN regexp_extract(framed, '(?s)^(.*)\^', 1) ELSE framed END AS line,
           TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) AS old_hash
    FROM hashed_dumps
),
valid AS (
    SELECT * FROM parsed WHERE old_hash IS NOT NULL
)
SELECT snap_date, schema_name, table_name, sha256(line) AS fp, count(*) AS copies FROM valid GROUP BY ALL
