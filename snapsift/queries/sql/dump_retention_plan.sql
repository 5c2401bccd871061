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
published AS (
    SELECT DISTINCT snap_date, schema_name, table_name FROM objects WHERE kind = 'delta' AND name = '_SUCCESS'
),
dumps AS (
    SELECT snap_date, schema_name, table_name, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes,
           max(event_at) FILTER (name = '_SUCCESS') AS dumped_at
    FROM objects WHERE kind = 'dump' GROUP BY ALL
),
backups AS (
    SELECT snap_date, schema_name, table_name, max(event_at) AS uploaded_at
    FROM objects WHERE kind = 'snapshot' AND is_data GROUP BY ALL
)
SELECT snap_date, schema_name, table_name, n_bytes,
       CASE WHEN (snap_date, schema_name, table_name) IN (FROM published)
                AND (snap_date + 1, schema_name, table_name) IN (FROM published) THEN 'drop'
            WHEN dumped_at IS NULL OR uploaded_at > dumped_at THEN 'rebuild'
            ELSE 'keep' END AS decision
FROM dumps LEFT JOIN backups USING (snap_date, schema_name, table_name)
