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
act AS (SELECT DISTINCT email, day FROM eff WHERE email IS NOT NULL),
isl AS (SELECT email, day, day - CAST(row_number() OVER (PARTITION BY email ORDER BY day) AS INTEGER) AS g FROM act),
runs AS (SELECT email, count(*) AS len, min(day) AS start FROM isl GROUP BY email, g),
ranked AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY len DESC, start ASC) AS rk FROM runs)
SELECT email, CAST(len AS INTEGER) AS longest_streak, start AS streak_start FROM ranked WHERE rk = 1
