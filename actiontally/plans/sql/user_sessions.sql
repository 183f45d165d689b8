WITH raw AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_extract(log_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(log_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day
    FROM action_log 
),
latest AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY log_file ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM (SELECT DISTINCT log_file, file_id, landed_at FROM raw)
    ) WHERE rn = 1
),
eff AS (
    SELECT DISTINCT ON (file_id, line_no) * FROM raw WHERE file_id IN (SELECT file_id FROM latest)
),
timed AS (
    SELECT email, action, try_cast(dt AS TIMESTAMP) AS t FROM eff
    WHERE email IS NOT NULL AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
marked AS (
    SELECT *, coalesce(t > lag(t) OVER (PARTITION BY email ORDER BY t) + INTERVAL 30 MINUTE, true) AS starts
    FROM timed WHERE t IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY email ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT email, min(t) AS session_start, max(t) AS session_end, count(*) AS lines,
    count(*) FILTER (WHERE action = 'CREATE') AS create_count,
    count(*) FILTER (WHERE action = 'READ') AS read_count,
    count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
    count(*) FILTER (WHERE action = 'DELETE') AS delete_count
FROM numbered GROUP BY email, session
