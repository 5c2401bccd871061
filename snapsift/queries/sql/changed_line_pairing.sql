WITH prev AS (
    SELECT file_name, line FROM backup_prev WHERE left(file_name, 1) NOT IN ('_', '.')
),
curr AS (
    SELECT file_name, line FROM backup_curr WHERE left(file_name, 1) NOT IN ('_', '.')
),
added AS (
    SELECT line, string_split(line, '|') AS vals FROM (SELECT line FROM curr EXCEPT SELECT line FROM prev)
),
removed AS (
    SELECT line, string_split(line, '|') AS vals FROM (SELECT line FROM prev EXCEPT SELECT line FROM curr)
),
tried AS (
    SELECT a.line AS new_line, r.line AS old_line,
           [i FOR i IN range(1, len(a.vals) + 1) IF a.vals[i] <> r.vals[i]] AS differing
    FROM added a JOIN removed r ON len(a.vals) = len(r.vals) AND (a.vals[1] = r.vals[1] OR a.vals[2] = r.vals[2])
    WHERE len(a.vals) >= 3
)
SELECT new_line, min(old_line) AS old_line, arg_min(differing[1], old_line)::INT AS field_no,
       count(*) AS n_candidates
FROM tried WHERE len(differing) = 1 GROUP BY ALL
