WITH e AS (
    SELECT r.request_id, r.model_id, CASE m.kind WHEN 'length' THEN CAST(coalesce(length(r.foo), 0) AS DOUBLE)
                  WHEN 'linear' THEN m.intercept + m.slope * coalesce(length(r.foo), 0) END AS expected
    FROM (SELECT request_id, any_value(model_id) AS model_id, any_value(foo) AS foo FROM requests GROUP BY request_id) r
    JOIN models m USING (model_id)
),
f AS (
    SELECT request_id, result FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result IS NULL, result) AS rn FROM replies
    ) WHERE rn = 1
)
SELECT e.request_id, e.model_id, f.result, e.expected FROM e JOIN f USING (request_id)
WHERE f.result IS NULL OR abs(f.result - e.expected) > 1e-6 * greatest(1.0, abs(e.expected))
