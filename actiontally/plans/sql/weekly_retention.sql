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
act AS (SELECT DISTINCT day, email FROM eff WHERE email IS NOT NULL),
days AS (SELECT DISTINCT day FROM eff),
dates AS (
    SELECT CAST(t AS DATE) AS report_date FROM (
        SELECT unnest(generate_series(min(day) + 1, max(day) + 14, INTERVAL 1 DAY)) AS t FROM days
    )
),
cur AS (SELECT DISTINCT d.report_date, a.email FROM dates d JOIN act a ON a.day BETWEEN d.report_date - 7 AND d.report_date - 1),
prev AS (SELECT DISTINCT d.report_date, a.email FROM dates d JOIN act a ON a.day BETWEEN d.report_date - 14 AND d.report_date - 8),
c AS (SELECT report_date, count(*) AS n FROM cur GROUP BY report_date),
p AS (SELECT report_date, count(*) AS n FROM prev GROUP BY report_date),
r AS (SELECT report_date, count(*) AS n FROM cur JOIN prev USING (report_date, email) GROUP BY report_date)
SELECT d.report_date, coalesce(p.n, 0) AS prev_users, coalesce(c.n, 0) AS cur_users, coalesce(r.n, 0) AS retained,
    coalesce(c.n, 0) - coalesce(r.n, 0) AS new_users, coalesce(p.n, 0) - coalesce(r.n, 0) AS lapsed_users
FROM dates d LEFT JOIN c USING (report_date) LEFT JOIN p USING (report_date) LEFT JOIN r USING (report_date)
WHERE EXISTS (SELECT 1 FROM days WHERE day BETWEEN d.report_date - 14 AND d.report_date - 1)
