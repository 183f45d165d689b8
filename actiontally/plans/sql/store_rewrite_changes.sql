WITH writes AS (
    SELECT count_file, written_at, dense_rank() OVER (PARTITION BY count_file ORDER BY written_at DESC) AS r,
        count(*) OVER (PARTITION BY count_file) AS n
    FROM (SELECT DISTINCT count_file, written_at FROM count_store)
),
sums AS (
    SELECT count_file, written_at, email,
        sum(coalesce(create_count, 0)) AS c, sum(coalesce(read_count, 0)) AS r_, sum(coalesce(update_count, 0)) AS u,
        sum(coalesce(delete_count, 0)) AS d
    FROM count_store GROUP BY count_file, written_at, email
),
latest AS (SELECT s.* FROM sums s JOIN writes w USING (count_file, written_at) WHERE w.r = 1 AND w.n >= 2),
prev AS (SELECT s.* FROM sums s JOIN writes w USING (count_file, written_at) WHERE w.r = 2)
SELECT coalesce(l.count_file, p.count_file) AS count_file, coalesce(l.email, p.email) AS email,
    CASE WHEN p.count_file IS NULL THEN 'added' WHEN l.count_file IS NULL THEN 'removed' ELSE 'changed' END AS change,
    (coalesce(l.c, 0) - coalesce(p.c, 0))::BIGINT AS create_delta,
    (coalesce(l.r_, 0) - coalesce(p.r_, 0))::BIGINT AS read_delta,
    (coalesce(l.u, 0) - coalesce(p.u, 0))::BIGINT AS update_delta,
    (coalesce(l.d, 0) - coalesce(p.d, 0))::BIGINT AS delete_delta
FROM latest l FULL OUTER JOIN prev p ON l.count_file = p.count_file AND l.email IS NOT DISTINCT FROM p.email
WHERE coalesce(l.c, 0) <> coalesce(p.c, 0) OR coalesce(l.r_, 0) <> coalesce(p.r_, 0)
   OR coalesce(l.u, 0) <> coalesce(p.u, 0) OR coalesce(l.d, 0) <> coalesce(p.d, 0)
