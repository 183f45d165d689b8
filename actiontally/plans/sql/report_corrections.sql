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
seen_latest AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY log_file ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM (SELECT DISTINCT log_file, file_id, landed_at FROM raw
              WHERE landed_at <= CAST(day + 1 AS TIMESTAMP) + INTERVAL 415 MINUTE)
    ) WHERE rn = 1
),
seen AS (
    SELECT DISTINCT ON (file_id, line_no) * FROM raw WHERE file_id IN (SELECT file_id FROM seen_latest)
),
seen_daily AS (
    SELECT day, email, count(*) FILTER (WHERE action = 'CREATE') AS create_count,
        count(*) FILTER (WHERE action = 'READ') AS read_count,
        count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
        count(*) FILTER (WHERE action = 'DELETE') AS delete_count
    FROM seen GROUP BY day, email
),
seen_merged AS (
    SELECT * FROM seen_daily
    UNION ALL
    SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM seen_daily d WHERE d.day = s.day)
),
published AS (
    SELECT CAST(day + k AS DATE) AS report_date, email, sum(create_count)::BIGINT AS create_count,
        sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count,
        sum(delete_count)::BIGINT AS delete_count
    FROM seen_merged, (SELECT unnest(range(1, 8))::INT AS k) WHERE day IS NOT NULL GROUP BY ALL
),
final AS (
    SELECT CAST(day + k AS DATE) AS report_date, email, sum(create_count)::BIGINT AS create_count,
        sum(read_count)::BIGINT AS read_count,
        sum(update_count)::BIGINT AS update_count,
        sum(delete_count)::BIGINT AS delete_count
    FROM merged, (SELECT unnest(range(1, 8))::INT AS k) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.report_date, f.report_date) AS report_date, coalesce(p.email, f.email) AS email,
    p.create_count AS published_create, p.read_count AS published_read, p.update_count AS published_update, p.delete_count AS published_delete,
    f.create_count AS final_create, f.read_count AS final_read, f.update_count AS final_update, f.delete_count AS final_delete
FROM published p FULL OUTER JOIN final f ON p.report_date = f.report_date AND p.email IS NOT DISTINCT FROM f.email
WHERE p.create_count IS DISTINCT FROM f.create_count OR p.read_count IS DISTINCT FROM f.read_count OR p.update_count IS DISTINCT FROM f.update_count OR p.delete_count IS DISTINCT FROM f.delete_count
