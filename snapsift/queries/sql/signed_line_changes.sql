WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
consecutive AS (
    SELECT * FROM snapshots
    INTERSECT SELECT snap_date + 1, schema_name, table_name FROM snapshots
),
counted AS (
    SELECT snap_date, schema_name, table_name, line, count(*) AS copies FROM snapshot_lines GROUP BY ALL
),
sides AS (
    SELECT snap_date, schema_name, table_name, line,
           coalesce(p.copies, 0) AS prev_copies, coalesce(c.copies, 0) AS curr_copies
    FROM counted c FULL JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM counted) p
        USING (snap_date, schema_name, table_name, line)
)
SELECT snap_date, schema_name, table_name, line,
       CASE WHEN prev_copies = 0 THEN 'added' WHEN curr_copies = 0 THEN 'removed' ELSE 'recounted' END
           AS change_kind,
       prev_copies, curr_copies
FROM sides SEMI JOIN consecutive USING (snap_date, schema_name, table_name)
WHERE prev_copies <> curr_copies
