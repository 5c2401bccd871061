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
timed AS (
    SELECT array_to_string(p[1:7], '/') || '/' AS folder, name, event_at,
           max(event_at) FILTER (name = '_SUCCESS') OVER (PARTITION BY p[1:7]) AS marker_at
    FROM objects WHERE kind IN ('delta', 'duplicate')
)
SELECT folder, marker_at, if(marker_at IS NULL, NULL, count(*) FILTER (event_at > marker_at)) AS n_after_marker,
       CASE WHEN marker_at IS NULL THEN 'no_marker'
            WHEN NOT bool_or(name = '_HEADER_000') THEN 'no_header'
            WHEN n_after_marker > 0 THEN 'marker_early'
            ELSE 'ok' END AS verdict
FROM timed GROUP BY folder, marker_at
