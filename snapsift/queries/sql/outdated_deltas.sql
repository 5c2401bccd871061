WITH puts AS (
    SELECT event_at, p[4] || ':' || p[5][9:] AS kind, try_strptime(left(p[5], 8), '%Y%m%d')::DATE AS snap_date,
           p[6] AS schema_name, p[7] AS table_name, p[8] AS name
    FROM (SELECT *, string_split(object_uri, '/') AS p FROM store_events WHERE event_kind = 'put')
    WHERE object_uri SIMILAR TO '[^/]+:/(/[^/]+){6}' AND p[5] SIMILAR TO '[0-9]{8}[HT]?'
        AND snap_date >= DATE '0001-01-01'
),
days AS (
    SELECT snap_date, schema_name, table_name,
           min(event_at) FILTER (kind = 'inbound:') AS begun_at,
           max(event_at) FILTER (kind = 'inbound:' AND left(name, 1) NOT IN ('_', '.')) AS uploaded_at,
           max(event_at) FILTER (kind = 'inbound:H' AND name = '_SUCCESS') AS dumped_at,
           max(event_at) FILTER (kind = 'outbound:T' AND name = '_SUCCESS') AS published_at
    FROM puts GROUP BY ALL
)
SELECT snap_date, schema_name, table_name, c.published_at,
       CASE WHEN p.begun_at IS NULL OR p.begun_at > c.published_at THEN 'no_earlier_backup'
            WHEN c.uploaded_at > c.dumped_at OR c.uploaded_at > c.published_at THEN 'late_files'
            WHEN p.uploaded_at > p.dumped_at OR p.uploaded_at > c.published_at THEN 'late_earlier_files' END AS reason
FROM days c LEFT JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM days) p
    USING (snap_date, schema_name, table_name)
WHERE c.published_at IS NOT NULL AND reason IS NOT NULL
