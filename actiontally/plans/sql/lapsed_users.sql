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
dates AS (
    SELECT CAST(t AS DATE) AS report_date FROM (
        SELECT unnest(generate_series(min(day) + 1, max(day) + 14, INTERVAL 1 DAY)) AS t FROM act
    )
),
cur AS (SELECT DISTINCT d.report_date, a.email FROM dates d JOIN act a ON a.day BETWEEN d.report_date - 7 AND d.report_date - 1),
prev AS (SELECT DISTINCT d.report_date, a.email FROM dates d JOIN act a ON a.day BETWEEN d.report_date - 14 AND d.report_date - 8)
SELECT p.report_date, p.email,
    (SELECT count(*) FROM eff e WHERE e.email = p.email AND e.day BETWEEN p.report_date - 14 AND p.report_date - 8) AS prev_lines
FROM prev p WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.report_date = p.report_date AND c.email = p.email)
