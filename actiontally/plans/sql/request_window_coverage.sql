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
store_rows AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_extract(count_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(count_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day FROM count_store
    QUALIFY written_at = max(written_at) OVER (PARTITION BY count_file)
),
stored AS (
    SELECT day, email,
        sum(coalesce(create_count, 0))::BIGINT AS create_count, sum(coalesce(read_count, 0))::BIGINT AS read_count,
        sum(coalesce(update_count, 0))::BIGINT AS update_count, sum(coalesce(delete_count, 0))::BIGINT AS delete_count
    FROM store_rows GROUP BY day, email
),
merged AS (
    SELECT * FROM daily
    UNION ALL
    SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.day = s.day)
),
req AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date,
        CASE WHEN coalesce(window_days, 7) > 0 THEN coalesce(window_days, 7) END AS window_days
    FROM report_requests
),
valid AS (
    SELECT report_date, window_days, count(*) AS requests FROM req
    WHERE report_date IS NOT NULL AND window_days IS NOT NULL GROUP BY report_date, window_days
),
days AS (SELECT DISTINCT day FROM merged),
grid AS (
    SELECT v.report_date, v.window_days, v.requests, CAST(v.report_date - CAST(k AS INTEGER) AS DATE) AS day
    FROM valid v, LATERAL (SELECT unnest(range(1, v.window_days + 1)) AS k)
)
SELECT report_date, CAST(window_days AS INTEGER) AS window_days, any_value(requests) AS requests,
    CAST(count_if(day IN (SELECT day FROM days)) AS INTEGER) AS present_days,
    CAST(window_days - count_if(day IN (SELECT day FROM days)) AS INTEGER) AS missing_days,
    min(day) FILTER (WHERE day NOT IN (SELECT day FROM days)) AS oldest_missing
FROM grid GROUP BY report_date, window_days
