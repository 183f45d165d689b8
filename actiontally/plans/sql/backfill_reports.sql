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
state AS (
    SELECT * FROM stored WHERE day < DATE '2025-02-01'
    UNION ALL
    SELECT * FROM daily WHERE day BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT * FROM stored s WHERE s.day BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
        AND NOT EXISTS (SELECT 1 FROM daily d WHERE d.day = s.day)
),
dates AS (SELECT CAST(unnest(generate_series(DATE '2025-02-02', DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS report_date)
SELECT d.report_date, x.email, sum(create_count)::BIGINT AS create_count, sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count, sum(delete_count)::BIGINT AS delete_count
FROM dates d JOIN state x ON x.day BETWEEN d.report_date - 7 AND d.report_date - 1
GROUP BY d.report_date, x.email
