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
FROM dates d JOIN daily x ON x.day BETWEEN d.report_date - 7 AND d.report_date - 1
GROUP BY d.report_date, x.email),
pairs AS (
    SELECT report_date, email FROM rep
    UNION
    SELECT report_date + 7, email FROM rep
)
SELECT p.report_date, p.email,
    (coalesce(c.create_count, 0) - coalesce(o.create_count, 0))::BIGINT AS create_delta,
    (coalesce(c.read_count, 0) - coalesce(o.read_count, 0))::BIGINT AS read_delta,
    (coalesce(c.update_count, 0) - coalesce(o.update_count, 0))::BIGINT AS update_delta,
    (coalesce(c.delete_count, 0) - coalesce(o.delete_count, 0))::BIGINT AS delete_delta
FROM pairs p
LEFT JOIN rep c ON c.report_date = p.report_date AND c.email IS NOT DISTINCT FROM p.email
LEFT JOIN rep o ON o.report_date = p.report_date - 7 AND o.email IS NOT DISTINCT FROM p.email
