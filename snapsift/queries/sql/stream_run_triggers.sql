WITH puts AS (
    SELECT DISTINCT * FROM store_events WHERE event_kind = 'put'
),
uploads AS (
    SELECT *, p[3] AS bucket, p[8] AS name, left(p[8], 1) NOT IN ('_', '.') AS is_data,
           CASE WHEN p[4] = 'inbound' AND p[5] SIMILAR TO '[0-9]{8}' THEN 'snapshot'
                WHEN p[4] = 'inbound' AND p[5] SIMILAR TO '[0-9]{8}H' THEN 'dump'
                WHEN p[4] = 'outbound' AND p[5] SIMILAR TO '[0-9]{8}T' THEN 'delta'
                WHEN p[4] = 'drop' AND p[7] SIMILAR TO '[0-9]{8}' THEN 'duplicate' END AS kind,
           try_strptime(if(p[4] = 'drop', p[7], left(p[5], 8)), '%Y%m%d')::DATE AS snap_date,
           if(p[4] = 'drop', p[5], p[6]) AS schema_name, if(p[4] = 'drop', p[6], p[7]) AS table_name
    FROM (SELECT *, string_split(object_uri, '/') AS p FROM puts)
    WHERE object_uri SIMILAR TO '[^/]+:/(/[^/]+){6}' AND kind IS NOT NULL AND snap_date >= DATE '0001-01-01'
),
complete AS (
    SELECT snap_date, schema_name, table_name, min(event_at) AS complete_at
    FROM uploads WHERE kind = 'snapshot' AND name = '_SUCCESS' GROUP BY ALL
)
SELECT schema_name, table_name, strftime(c.snap_date, '%Y%m%d') AS curr_id,
       strftime(p.snap_date, '%Y%m%d') AS prev_id, greatest(c.complete_at, p.complete_at) AS ready_at
FROM complete c JOIN complete p USING (schema_name, table_name) WHERE p.snap_date = c.snap_date - 1
