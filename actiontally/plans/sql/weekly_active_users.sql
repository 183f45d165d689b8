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
dates AS (
    SELECT CAST(t AS DATE) AS report_date FROM (
        SELECT unnest(generate_series(min(day) + 1, max(day) + 7, INTERVAL 1 DAY)) AS t FROM eff
    )
)
SELECT d.report_date, count(DISTINCT e.email) AS users, count(*) AS lines
FROM dates d JOIN eff e ON e.day BETWEEN d.report_date - 7 AND d.report_date - 1
GROUP BY d.report_date
