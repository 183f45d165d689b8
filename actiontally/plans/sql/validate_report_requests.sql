WITH req AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date,
        CASE WHEN coalesce(window_days, 7) > 0 THEN coalesce(window_days, 7) END AS window_days
    FROM report_requests
),
valid AS (
    SELECT report_date, window_days, count(*) AS requests FROM req
    WHERE report_date IS NOT NULL AND window_days IS NOT NULL GROUP BY report_date, window_days
)
SELECT request_id, report_date, CAST(window_days AS INTEGER) AS window_days,
    (report_date IS NOT NULL AND window_days IS NOT NULL) AS valid FROM req
