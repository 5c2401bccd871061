WITH marked AS (SELECT *, file_name[1] NOT IN ('_', '.') AS is_data FROM received_lines),
folders AS (
    SELECT snap_date, schema_name, table_name, folder_kind, list_contains(
        list(line) FILTER (file_name = '_SUCCESS'), (count(DISTINCT line) FILTER (is_data))::VARCHAR
    ) AS is_sound
    FROM marked GROUP BY ALL
),
days AS (SELECT snap_date, schema_name, table_name, count(*) FILTER (is_sound) AS n_sound FROM folders GROUP BY ALL),
stops AS (SELECT schema_name, table_name, min(snap_date) FILTER (n_sound < 2) AS blocked_date FROM days GROUP BY ALL),
progress AS (
    SELECT schema_name, table_name, blocked_date, max(snap_date) AS as_of
    FROM days JOIN stops USING (schema_name, table_name)
    WHERE blocked_date IS NULL OR snap_date < blocked_date
    GROUP BY ALL
),
last_events AS (
    FROM marked JOIN progress USING (schema_name, table_name)
    WHERE is_data AND snap_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, line ORDER BY snap_date DESC, folder_kind) = 1
)
SELECT schema_name, table_name, line, snap_date AS added_date, as_of, blocked_date
FROM last_events WHERE folder_kind = 'delta'
