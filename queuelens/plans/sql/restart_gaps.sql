WITH s AS (
    SELECT *, lead(run_id) OVER w AS next_run_id, lead(started_at) OVER w AS next_started_at
    FROM runs WHERE stop_reason IS NULL OR stop_reason <> 'invalid config'
    WINDOW w AS (PARTITION BY node ORDER BY started_at, run_id)
),
p AS (SELECT *, epoch_us(next_started_at) - epoch_us(stopped_at) AS gap_us FROM s WHERE next_run_id IS NOT NULL),
r AS (SELECT request_id, any_value(node) AS node, any_value(submitted_at) AS submitted_at FROM requests WHERE NOT rejected GROUP BY request_id)
SELECT p.node, p.run_id, p.next_run_id, p.stop_reason, p.gap_us,
       CASE WHEN p.gap_us IS NULL OR p.gap_us <= 0 THEN 0 ELSE
           (SELECT count(*) FROM r WHERE r.node = p.node AND r.submitted_at >= p.stopped_at AND r.submitted_at < p.next_started_at) END AS queued_in_gap
FROM p
