WITH store_rows AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_extract(count_file, '([^/]*)\.csv$', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_extract(count_file, '([^/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS day FROM count_store
    QUALIFY written_at = max(written_at) OVER (PARTITION BY count_file)
),
stored AS (
    SELECT day, email,
        sum(coalesce(create_count, 0))::BIGINT AS create_count, sum(coalesce(read_count, 0))::BIGINT AS read_count,
        sum(coalesce(update_count, 0))::BIGINT AS update_count, sum(coalesce(delete_count, 0))::BIGINT AS delete_count
    FROM store_rows GROUP BY day, email
)
SELECT * FROM stored
