WITH ev AS (
    SELECT 'user' || CAST(user_id AS VARCHAR) || '@example.com' AS email,
        CASE event_type WHEN 'signup' THEN 'CREATE' WHEN 'view' THEN 'READ'
                        WHEN 'click' THEN 'UPDATE' WHEN 'purchase' THEN 'DELETE' END AS action,
        CAST(ts AS DATE) AS day
    FROM events
),
dates AS (SELECT CAST(unnest(generate_series(DATE '2024-01-08', DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS report_date)
SELECT d.report_date, e.email, count(*) FILTER (WHERE action = 'CREATE') AS create_count,
        count(*) FILTER (WHERE action = 'READ') AS read_count,
        count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
        count(*) FILTER (WHERE action = 'DELETE') AS delete_count
FROM dates d JOIN ev e ON e.day BETWEEN d.report_date - 7 AND d.report_date - 1
GROUP BY d.report_date, e.email
