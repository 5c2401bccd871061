WITH parts AS (
    SELECT request_id, '/' || schema_name || '/' || table_name AS tail,
           rtrim(input_root, '/') AS i, rtrim(output_root, '/') AS o, rtrim(nullif(dup_root, ''), '/') AS d,
           coalesce(prev_id, strftime(submitted_at::DATE - 1, '%Y%m%d')) AS prev,
           coalesce(curr_id, strftime(submitted_at, '%Y%m%d')) AS curr
    FROM run_requests
)
SELECT request_id,
       i || '/' || prev || tail || '/' AS prev_path, i || '/' || curr || tail || '/' AS curr_path,
       i || '/' || prev || 'H' || tail || '/' AS prev_dump_path,
       i || '/' || curr || 'H' || tail || '/' AS curr_dump_path,
       o || '/' || curr || 'T' || tail || '/' AS delta_path, d || tail || '/' || curr AS dup_path,
       if(contains(delta_path, '://'), regexp_extract(delta_path, '://([^/]*)', 1), NULL) AS delta_bucket,
       if(contains(delta_path, '://'), regexp_extract(delta_path, '(?s)://[^/]*/(.*)', 1), NULL) AS delta_prefix
FROM parts
