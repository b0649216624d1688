WITH d AS (
    SELECT run_id, count(*) AS distinct_rows, sum(c) AS reply_rows FROM (
        SELECT request_id, run_id, epoch_id, partition_id, result, submitted_at, replied_at, logged_at, count(*) AS c
        FROM replies GROUP BY ALL) GROUP BY run_id
),
rs AS (
    SELECT run_id, count(DISTINCT request_id) FILTER (WHERE EXISTS (
        SELECT 1 FROM replies o
        WHERE o.request_id = r.request_id AND o.run_id <> r.run_id AND o.replied_at < r.replied_at)) AS rescored
    FROM replies r GROUP BY run_id
)
SELECT run_id, CAST(reply_rows AS BIGINT) AS reply_rows, distinct_rows, CAST(reply_rows - distinct_rows AS BIGINT) AS copy_rows, rescored
FROM d JOIN rs USING (run_id)
