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
seen_latest AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY log_file ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM (SELECT DISTINCT log_file, file_id, landed_at FROM raw
              WHERE landed_at <= CAST(day + 1 AS TIMESTAMP) + INTERVAL 415 MINUTE)
    ) WHERE rn = 1
),
seen AS (SELECT day, count(*) AS n FROM (SELECT DISTINCT day, file_id, line_no FROM raw WHERE file_id IN (SELECT file_id FROM seen_latest)) GROUP BY day),
fin AS (SELECT day, count(*) AS n FROM eff GROUP BY day)
SELECT coalesce(f.day, s.day) AS day, coalesce(s.n, 0) AS seen_lines, coalesce(f.n, 0) AS final_lines,
    coalesce(f.n, 0) - coalesce(s.n, 0) AS missed_lines
FROM fin f FULL OUTER JOIN seen s USING (day)
