WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY landed_at, file_id) AS a,
        row_number() OVER (PARTITION BY log_file ORDER BY landed_at DESC, file_id DESC) AS z,
        count(*) OVER (PARTITION BY log_file) AS n
    FROM log_manifest
),
lines AS (SELECT file_id, count(DISTINCT line_no) AS k FROM action_log GROUP BY file_id)
SELECT r.log_file, any_value(r.n) AS deliveries, min(r.landed_at) AS first_landed_at, max(r.landed_at) AS last_landed_at,
    coalesce(max(l.k) FILTER (WHERE r.a = 1), 0)::BIGINT AS first_lines,
    coalesce(max(l.k) FILTER (WHERE r.z = 1), 0)::BIGINT AS last_lines
FROM ranked r LEFT JOIN lines l USING (file_id) WHERE r.n >= 2 GROUP BY r.log_file
