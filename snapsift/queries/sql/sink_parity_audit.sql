WITH live AS (
    SELECT * FROM store_events
    QUALIFY row_number() OVER (PARTITION BY object_uri ORDER BY event_at DESC, event_id DESC) = 1
        AND event_kind = 'put'
),
objects AS (
    SELECT *, p[3] AS bucket, p[8] AS name, left(p[8], 1) NOT IN ('_', '.') AS is_data,
           CASE WHEN p[4] = 'inbound' AND p[5] SIMILAR TO '[0-9]{8}' THEN 'snapshot'
                WHEN p[4] = 'inbound' AND p[5] SIMILAR TO '[0-9]{8}H' THEN 'dump'
                WHEN p[4] = 'outbound' AND p[5] SIMILAR TO '[0-9]{8}T' THEN 'delta'
                WHEN p[4] = 'drop' AND p[7] SIMILAR TO '[0-9]{8}' THEN 'duplicate' END AS kind,
           try_strptime(if(p[4] = 'drop', p[7], left(p[5], 8)), '%Y%m%d')::DATE AS snap_date,
           if(p[4] = 'drop', p[5], p[6]) AS schema_name, if(p[4] = 'drop', p[6], p[7]) AS table_name
    FROM (SELECT *, string_split(object_uri, '/') AS p FROM live)
    WHERE object_uri SIMILAR TO '[^/]+:/(/[^/]+){6}' AND kind IS NOT NULL AND snap_date >= DATE '0001-01-01'
),
originals AS (
    SELECT snap_date, schema_name, table_name, name, size_bytes FROM objects WHERE kind = 'delta'
),
copies AS (
    SELECT snap_date, schema_name, table_name, name, size_bytes FROM objects WHERE kind = 'duplicate'
),
facts AS (
    SELECT *, 'first' AS fact FROM originals
    UNION ALL SELECT *, 'second' FROM copies
    UNION ALL SELECT *, 'only_first' FROM (FROM originals EXCEPT FROM copies)
    UNION ALL SELECT *, 'only_second' FROM (FROM copies EXCEPT FROM originals)
)
SELECT snap_date, schema_name, table_name,
       count(*) FILTER (fact = 'only_first') AS n_only_primary,
       count(*) FILTER (fact = 'only_second') AS n_only_duplicate,
       CASE WHEN NOT bool_or(fact = 'first') THEN 'no_primary'
            WHEN NOT bool_or(fact = 'second') THEN 'no_duplicate'
            WHEN n_only_primary = 0 AND n_only_duplicate = 0 THEN 'same'
            ELSE 'different' END AS verdict
FROM facts SEMI JOIN copies USING (schema_name, table_name) GROUP BY snap_date, schema_name, table_name
