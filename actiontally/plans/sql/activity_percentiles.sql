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
daily AS (
    SELECT day, email, count(*) FILTER (WHERE action = 'CREATE') AS create_count,
        count(*) FILTER (WHERE action = 'READ') AS read_count,
        count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
        count(*) FILTER (WHERE action = 'DELETE') AS delete_count
    FROM eff GROUP BY day, email
),
dates AS (
    SELECT CAST(t AS DATE) AS report_date FROM (
        SELECT unnest(generate_series(min(day) + 1, max(day) + 7, INTERVAL 1 DAY)) AS t FROM daily
    )
),
rep AS (SELECT d.report_date, x.email, sum(create_count)::BIGINT AS create_count, sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count, sum(delete_count)::BIGINT AS delete_count
FROM dates d JOIN (SELECT * FROM daily WHERE email IS NOT NULL) x ON x.day BETWEEN d.report_date - 7 AND d.report_date - 1
GROUP BY d.report_date, x.email),
tot AS (SELECT report_date, email, (create_count + read_count + update_count + delete_count)::BIGINT AS total FROM rep),
ranked AS (
    SELECT report_date, total, row_number() OVER (PARTITION BY report_date ORDER BY total) AS pos,
        count(*) OVER (PARTITION BY report_date) AS n
    FROM tot
)
SELECT report_date, any_value(n) AS users,
    min(total) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50,
    min(total) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90,
    min(total) FILTER (WHERE pos * 100 >= 99 * n) AS p99,
    max(total) AS max_total
FROM ranked GROUP BY report_date
