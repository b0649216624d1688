SELECT r.request_id, r.model_id, CASE m.kind WHEN 'length' THEN CAST(coalesce(length(r.foo), 0) AS DOUBLE)
                  WHEN 'linear' THEN m.intercept + m.slope * coalesce(length(r.foo), 0) END AS result
FROM (SELECT request_id, any_value(model_id) AS model_id, any_value(foo) AS foo FROM requests GROUP BY request_id) r
JOIN models m USING (model_id)
