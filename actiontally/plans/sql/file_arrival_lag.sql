SELECT file_id, log_file, CASE WHEN regexp_full_match(regexp_extract(log_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(log_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day, landed_at,
    CAST(floor(epoch_us(landed_at - CAST(CASE WHEN regexp_full_match(regexp_extract(log_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(log_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END + 1 AS TIMESTAMP)) / 1000000) AS BIGINT) AS lag_seconds,
    NOT EXISTS (SELECT 1 FROM log_manifest o WHERE o.log_file = m.log_file
                AND (o.landed_at > m.landed_at OR (o.landed_at = m.landed_at AND o.file_id > m.file_id))) AS latest
FROM log_manifest m
