WITH lines AS (SELECT * FROM snapshot_lines WHERE snap_date = DATE '2024-03-05'),
headers AS (SELECT * FROM snapshot_headers WHERE snap_date = DATE '2024-03-05'),
dumped AS (SELECT * FROM hashed_dumps WHERE snap_date = DATE '2024-03-04'),
later AS (SELECT schema_name, table_name FROM lines UNION SELECT schema_name, table_name FROM headers),
earlier AS (
    SELECT schema_name, table_name, regexp_extract(framed, '(?s)^(.*)\^', 1) AS line
    FROM dumped
    WHERE TRY_CAST(regexp_extract(framed, '\^(-?[0-9]+)$', 1) AS BIGINT) IS NOT NULL
),
published AS (FROM later SEMI JOIN earlier USING (schema_name, table_name)),
delta AS (
    FROM lines SEMI JOIN published USING (schema_name, table_name)
    ANTI JOIN earlier USING (schema_name, table_name, line)
)
SELECT schema_name, table_name, 'data' AS kind, line FROM delta
UNION ALL
SELECT schema_name, table_name, 'header', header_line FROM headers SEMI JOIN published USING (schema_name, table_name)
UNION ALL
SELECT schema_name, table_name, 'marker', count(DISTINCT line)::VARCHAR
FROM published LEFT JOIN delta USING (schema_name, table_name) GROUP BY ALL
UNION ALL
SELECT schema_name, table_name, 'refused', 'missing_prev' FROM later ANTI JOIN published USING (schema_name, table_name)
UNION ALL
SELECT DISTINCT schema_name, table_name, 'refused', 'missing_curr'
FROM dumped ANTI JOIN later USING (schema_name, table_name)
