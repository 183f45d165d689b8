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
both_days AS (SELECT day FROM stored INTERSECT SELECT day FROM daily),
s AS (SELECT * FROM stored WHERE day IN (SELECT day FROM both_days)),
r AS (SELECT * FROM daily WHERE day IN (SELECT day FROM both_days))
SELECT coalesce(s.day, r.day) AS day, coalesce(s.email, r.email) AS email,
    s.create_count AS stored_create, s.read_count AS stored_read, s.update_count AS stored_update, s.delete_count AS stored_delete,
    r.create_count AS raw_create, r.read_count AS raw_read, r.update_count AS raw_update, r.delete_count AS raw_delete
FROM s FULL OUTER JOIN r ON s.day = r.day AND s.email IS NOT DISTINCT FROM r.email
WHERE s.day IS NULL OR r.day IS NULL OR s.create_count <> r.create_count OR s.read_count <> r.read_count
   OR s.update_count <> r.update_count OR s.delete_count <> r.delete_count
