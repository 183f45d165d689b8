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
per AS (SELECT day, email, count(*) AS n FROM eff GROUP BY day, email),
tot AS (SELECT day, sum(n)::BIGINT AS lines FROM per GROUP BY day),
best AS (
    SELECT day, email, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, email ASC) AS rk
    FROM per WHERE email IS NOT NULL
)
SELECT b.day, b.email AS top_email, b.n AS top_lines, t.lines, b.n / t.lines AS share
FROM best b JOIN tot t USING (day) WHERE b.rk = 1
