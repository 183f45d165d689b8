WITH m AS (
    SELECT split_part(log_file, '/', 1) AS collector, landed_at,
        CASE WHEN regexp_full_match(regexp_extract(log_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(log_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day
    FROM log_manifest
),
lags AS (
    SELECT collector, CAST(date_trunc('week', day) AS DATE) AS week,
        CAST(floor(epoch_us(landed_at - CAST(day + 1 AS TIMESTAMP)) / 1000000) AS BIGINT) AS lag,
        landed_at > CAST(day + 1 AS TIMESTAMP) + INTERVAL 415 MINUTE AS missed
    FROM m WHERE day IS NOT NULL
)
SELECT collector, week, count(*) AS deliveries, quantile_cont(lag, 0.5) AS median_lag_seconds,
    max(lag) AS max_lag_seconds, count(*) FILTER (WHERE missed) AS missed_schedule
FROM lags GROUP BY collector, week
