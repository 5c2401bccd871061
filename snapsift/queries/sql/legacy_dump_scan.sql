SELECT snap_date, schema_name, table_name,
       CASE WHEN contains(framed, '^') THEN regexp_extract(framed, '(?s)^(.*)\^', 1) ELSE framed END AS line,
       TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) AS old_hash
FROM hashed_dumps
