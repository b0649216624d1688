SELECT request_id, any_value(caller_id) AS caller_id, any_value(model_id) AS model_id,
       any_value(foo) AS foo, any_value(extra) AS extra, any_value(submitted_at) AS submitted_at,
       any_value(timeout_ms) AS timeout_ms
FROM requests r
WHERE NOT rejected AND submitted_at <= TIMESTAMPTZ '2026-05-04 12:00:00+00'
  AND (timeout_ms = 0 OR submitted_at + to_milliseconds(timeout_ms) > TIMESTAMPTZ '2026-05-04 12:00:00+00')
  AND NOT EXISTS (SELECT 1 FROM replies p WHERE p.request_id = r.request_id AND p.replied_at <= TIMESTAMPTZ '2026-05-04 12:00:00+00')
GROUP BY request_id
