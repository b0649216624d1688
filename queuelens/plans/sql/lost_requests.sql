WITH l AS (
    SELECT request_id, any_value(node) AS node, any_value(submitted_at) AS submitted_at FROM requests r
    WHERE NOT rejected AND dequeued_at IS NULL
      AND NOT EXISTS (SELECT 1 FROM replies p WHERE p.request_id = r.request_id)
    GROUP BY request_id
),
c AS (
    SELECT l.request_id, arg_max(s.run_id, s.started_at) AS run_id, arg_max(s.stop_reason, s.started_at) AS stop_reason
    FROM l JOIN runs s ON s.node = l.node AND s.started_at <= l.submitted_at
        AND (s.stopped_at IS NULL OR s.stopped_at > l.submitted_at)
        AND (s.stop_reason IS NULL OR s.stop_reason <> 'invalid config')
    GROUP BY l.request_id
)
SELECT l.request_id, l.node, l.submitted_at, c.run_id, c.stop_reason FROM l LEFT JOIN c USING (request_id)
