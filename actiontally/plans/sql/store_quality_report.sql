WITH w AS (
    SELECT count_file, written_at, count(*) AS rows,
        count_if(email IS NULL)::BIGINT AS null_email_rows,
        sum((create_count IS NULL)::INT + (read_count IS NULL)::INT + (update_count IS NULL)::INT + (delete_count IS NULL)::INT)::BIGINT AS null_counter_cells
    FROM count_store GROUP BY count_file, written_at
),
d AS (
    SELECT count_file, written_at, count(*) AS distinct_rows FROM (
        SELECT DISTINCT count_file, written_at, email, create_count, read_count, update_count, delete_count FROM count_store
    ) GROUP BY count_file, written_at
)
SELECT w.count_file, w.written_at, w.rows, w.null_email_rows, w.null_counter_cells,
    (w.rows - d.distinct_rows)::BIGINT AS repeated_rows,
    EXISTS (SELECT 1 FROM count_store c WHERE c.count_file = w.count_file AND c.written_at > w.written_at) AS superseded
FROM w JOIN d USING (count_file, written_at)
