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
firsts AS (SELECT email, min(day) AS first_day FROM eff WHERE email IS NOT NULL GROUP BY email),
act AS (SELECT DISTINCT day, email FROM eff WHERE email IS NOT NULL)
SELECT a.day, count(*) AS active_users, count_if(a.day = f.first_day)::BIGINT AS new_users,
    (count(*) - count_if(a.day = f.first_day))::BIGINT AS returning_users
FROM act a JOIN firsts f USING (email) GROUP BY a.day
