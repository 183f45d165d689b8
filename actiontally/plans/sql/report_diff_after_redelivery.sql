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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY landed_at DESC, file_id DESC) AS place
    FROM (SELECT DISTINCT log_file, file_id, landed_at, day FROM raw)
),
again AS (
    SELECT n.log_file, n.day, n.file_id AS newest, p.file_id AS previous
    FROM ranked n JOIN ranked p USING (log_file) WHERE n.place = 1 AND p.place = 2 AND n.day IS NOT NULL
),
before_lines AS (
    SELECT a.log_file AS changed, e.day, e.email, e.action FROM again a JOIN eff e ON e.day = a.day AND e.file_id <> a.newest
    UNION ALL
    SELECT a.log_file, a.day, r.email, r.action
    FROM again a JOIN (SELECT DISTINCT ON (file_id, line_no) * FROM raw) r ON r.file_id = a.previous
),
before_daily AS (
    SELECT changed, day, email, count(*) FILTER (WHERE action = 'CREATE') AS create_count,
        count(*) FILTER (WHERE action = 'READ') AS read_count,
        count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
        count(*) FILTER (WHERE action = 'DELETE') AS delete_count
    FROM before_lines GROUP BY ALL
    UNION ALL
    SELECT a.log_file, m.* FROM again a JOIN merged m ON m.day <> a.day AND abs(m.day - a.day) < 7
),
dates AS (SELECT log_file, CAST(day + k AS DATE) AS report_date FROM again, (SELECT unnest(range(1, 8))::INT AS k)),
p AS (
    SELECT d.log_file, d.report_date, b.email, sum(create_count)::BIGINT AS create_count,
        sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count,
        sum(delete_count)::BIGINT AS delete_count
    FROM dates d JOIN before_daily b ON b.changed = d.log_file AND b.day BETWEEN d.report_date - 7 AND d.report_date - 1
    GROUP BY ALL
),
f AS (
    SELECT d.log_file, d.report_date, m.email, sum(create_count)::BIGINT AS create_count,
        sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count,
        sum(delete_count)::BIGINT AS delete_count
    FROM dates d JOIN merged m ON m.day BETWEEN d.report_date - 7 AND d.report_date - 1
    GROUP BY ALL
)
SELECT coalesce(p.log_file, f.log_file) AS log_file, coalesce(p.report_date, f.report_date) AS report_date, coalesce(p.email, f.email) AS email,
    p.create_count AS old_create, p.read_count AS old_read, p.update_count AS old_update, p.delete_count AS old_delete,
    f.create_count AS new_create, f.read_count AS new_read, f.update_count AS new_update, f.delete_count AS new_delete
FROM p FULL OUTER JOIN f ON p.log_file = f.log_file AND p.report_date = f.report_date AND p.email IS NOT DISTINCT FROM f.email
WHERE p.create_count IS DISTINCT FROM f.create_count OR p.read_count IS DISTINCT FROM f.read_count OR p.update_count IS DISTINCT FROM f.update_count OR p.delete_count IS DISTINCT FROM f.delete_count
