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
weeks AS (
    SELECT DISTINCT email, CAST(date_trunc('week', day) AS DATE) AS week FROM merged WHERE email IS NOT NULL AND day IS NOT NULL
),
firsts AS (SELECT email, min(week) AS cohort_week FROM weeks GROUP BY email),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week),
later AS (
    SELECT cohort_week, cohort_users, unnest(range(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM cohorts
)
SELECT cohort_week, weeks_since, cohort_users,
    (SELECT count(*) FROM firsts f JOIN weeks w USING (email)
     WHERE f.cohort_week = l.cohort_week AND w.week = l.cohort_week + 7 * l.weeks_since) AS active_users
FROM later l
