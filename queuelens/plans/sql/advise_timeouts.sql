WITH f AS (SELECT request_id, min(replied_at) AS replied_at FROM replies GROUP BY 1),
r AS (
    SELECT DISTINCT q.request_id, q.model_id, epoch_us(f.replied_at) - epoch_us(q.submitted_at) AS us
    FROM requests q LEFT JOIN f USING (request_id) WHERE NOT q.rejected
),
k AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY us) AS nth, count(*) OVER (PARTITION BY model_id) AS n
      FROM r WHERE us IS NOT NULL),
a AS (SELECT model_id, greatest(floor(us / 1000)::BIGINT + 1, 1) AS ms FROM k WHERE nth = ceil(n * 99 / 100.0))
SELECT m.model_id, count(r.request_id) AS requests, count(r.us) AS answered, m.default_timeout_ms AS current_ms,
    CASE m.default_timeout_ms WHEN 0 THEN 0 ELSE CASE WHEN m.default_timeout_ms IS NOT NULL THEN
        count(*) FILTER (r.request_id IS NOT NULL AND (r.us IS NULL OR r.us >= m.default_timeout_ms * 1000)) END END AS current_failures,
    a.ms AS advised_ms,
    CASE WHEN a.ms IS NOT NULL THEN
        count(*) FILTER (r.request_id IS NOT NULL AND (r.us IS NULL OR r.us >= a.ms * 1000)) END AS advised_failures
FROM models m LEFT JOIN r USING (model_id) LEFT JOIN a USING (model_id)
GROUP BY m.model_id, m.default_timeout_ms, a.ms
