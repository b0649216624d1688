WITH req AS (
    SELECT request_id, any_value(node) AS node, any_value(caller_id) AS caller_id,
           any_value(model_id) AS model_id, any_value(submitted_at) AS submitted_at,
           any_value(timeout_ms) AS timeout_ms, any_value(rejected) AS rejected,
           any_value(dequeued_at) AS dequeued_at
    FROM requests GROUP BY request_id
),
fr AS (
    SELECT request_id, run_id AS first_run_id, replied_at AS first_replied_at, result AS first_result, reply_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result IS NULL, result) AS rn,
               count(*) OVER (PARTITION BY request_id) AS reply_rows
        FROM replies
    ) WHERE rn = 1
),
j AS (
    SELECT r.*, f.first_run_id, f.first_replied_at, f.first_result, coalesce(f.reply_rows, 0) AS reply_rows,
           CASE WHEN NOT r.rejected AND r.timeout_ms <> 0 THEN r.submitted_at + to_milliseconds(r.timeout_ms) END AS deadline
    FROM req r LEFT JOIN fr f USING (request_id)
),
st AS (
    SELECT *,
        CASE WHEN rejected THEN 'rejected'
             WHEN first_replied_at IS NOT NULL AND (deadline IS NULL OR first_replied_at < deadline) THEN 'completed'
             WHEN deadline IS NOT NULL THEN 'timed_out'
             ELSE 'pending' END AS status
    FROM j
),
oc AS (
    SELECT *,
        CASE WHEN status = 'completed' THEN first_result END AS result,
        CASE status WHEN 'completed' THEN first_replied_at
                    WHEN 'timed_out' THEN greatest(deadline, submitted_at)
                    WHEN 'rejected' THEN submitted_at END AS resolved_at,
        CASE WHEN status = 'completed' THEN epoch_us(first_replied_at) - epoch_us(submitted_at) END AS latency_us
    FROM st
)
SELECT request_id, node, make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 1000000)) AS window_start,
       CAST(row_number() OVER (PARTITION BY node, make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 1000000)) ORDER BY submitted_at, request_id) AS INTEGER) AS arrival,
       row_number() OVER (PARTITION BY node, make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 1000000)) ORDER BY submitted_at, request_id) > 3000 AS rejected
FROM req
