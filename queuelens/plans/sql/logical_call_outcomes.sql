WITH RECURSIVE r AS (
    SELECT request_id, any_value(retry_of) AS retry_of FROM requests GROUP BY request_id
),
walk(start, cur, depth, path) AS (
    SELECT request_id, request_id, 0, [request_id] FROM r
    UNION ALL
    SELECT w.start, n.retry_of, w.depth + 1, list_append(w.path, n.retry_of)
    FROM walk w
    JOIN r n ON n.request_id = w.cur
    JOIN r p ON p.request_id = n.retry_of
    WHERE NOT list_contains(w.path, n.retry_of)
),
last AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
),
chains AS (
    SELECT l.start AS request_id,
           EXISTS (SELECT 1 FROM r k WHERE k.request_id = t.retry_of) AS cycle,
           l.cur, l.depth, t.retry_of AS end_link
    FROM last l JOIN r t ON t.request_id = l.cur
),
rc AS (
    SELECT request_id,
           CASE WHEN cycle THEN NULL ELSE cur END AS root_id,
           CASE WHEN cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS attempt,
           CASE WHEN cycle THEN false ELSE end_link IS NOT NULL END AS broken
    FROM chains
),
req AS (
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
SELECT g.root_id,
       any_value(CASE WHEN g.request_id = g.root_id THEN oc.caller_id END) AS caller_id,
       count(*) AS attempts,
       CASE WHEN bool_or(oc.status = 'completed') THEN 'completed'
            ELSE arg_max(oc.status, (oc.submitted_at, oc.request_id)) END AS final_status,
       min(oc.submitted_at) AS first_submitted_at,
       min(CASE WHEN oc.status = 'completed' THEN oc.first_replied_at END) AS completed_at
FROM rc g JOIN oc USING (request_id) WHERE g.root_id IS NOT NULL GROUP BY g.root_id
