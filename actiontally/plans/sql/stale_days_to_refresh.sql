WITH m AS (
    SELECT CASE WHEN regexp_full_match(regexp_extract(log_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(log_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day, max(landed_at) AS newest_landed_at FROM log_manifest GROUP BY 1
),
s AS (SELECT CASE WHEN regexp_full_match(regexp_extract(count_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(count_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day, max(written_at) AS stored_at FROM count_store GROUP BY 1)
SELECT m.day, m.newest_landed_at, s.stored_at, (s.stored_at IS NULL OR s.stored_at < m.newest_landed_at) AS stale
FROM m LEFT JOIN s USING (day) WHERE m.day IS NOT NULL
