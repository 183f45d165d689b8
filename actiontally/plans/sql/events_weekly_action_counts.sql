WITH ev AS (
    SELECT 'user' || CAST(user_id AS VARCHAR) || '@example.com' AS email,
        CASE event_type WHEN 'signup' THEN 'CREATE' WHEN 'view' THEN 'READ'
                        WHEN 'click' THEN 'UPDATE' WHEN 'purchase' THEN 'DELETE' END AS action,
        CAST(ts AS DATE) AS day
    FROM events
)
SELECT DATE '2024-01-15' AS report_date, email, count(*) FILTER (WHERE action = 'CREATE') AS create_count,
        count(*) FILTER (WHERE action = 'READ') AS read_count,
        count(*) FILTER (WHERE action = 'UPDATE') AS update_count,
        count(*) FILTER (WHERE action = 'DELETE') AS delete_count
FROM ev WHERE day BETWEEN DATE '2024-01-08' AND DATE '2024-01-14' GROUP BY email
