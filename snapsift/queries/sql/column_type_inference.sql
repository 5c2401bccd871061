WITH named AS (
    SELECT snap_date, schema_name, table_name, line,
           string_split(line, '|') AS vals, string_split(header_line, '|') AS names
    FROM snapshot_lines JOIN snapshot_headers USING (snap_date, schema_name, table_name)
),
cells AS (
    SELECT schema_name, table_name, unnest(names) AS column_name, unnest(vals) AS v
    FROM named WHERE len(vals) = len(names)
),
tally AS (
    SELECT schema_name, table_name, column_name, count(*) AS n_values, [
        count(*) FILTER (v IN ('t', 'f')),
        count(*) FILTER (v SIMILAR TO '-?[0-9]+'),
        count(*) FILTER (v SIMILAR TO '-?[0-9]+(\.[0-9]+)?'),
        count(*) FILTER (length(v) = 10 AND TRY_CAST(v AS DATE)::VARCHAR = v),
        count(*) FILTER (length(v) = 19 AND TRY_CAST(v AS TIMESTAMP)::VARCHAR = v),
        count(*) FILTER (v <> '')
    ] AS fits
    FROM cells GROUP BY ALL
)
SELECT schema_name, table_name, column_name,
       ['boolean', 'integer', 'decimal', 'date', 'timestamp', 'text'][choice] AS inferred_type,
       n_values, n_values - fits[6] AS n_empty, fits[6] - fits[choice] AS n_misfits
FROM (SELECT *, if(fits[6] = 0, 6, list_position([n * 100 >= fits[6] * 95 FOR n IN fits], true)) AS choice FROM tally)
