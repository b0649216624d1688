-- Compares both distributions at every length that occurs for the model.
WITH r AS (
    SELECT request_id, any_value(model_id) AS model_id, time_bucket(INTERVAL 1 hour, any_value(submitted_at)) AS hour,
           coalesce(length(any_value(foo)), 0) AS l, any_value(foo) IS NULL AS no_foo
    FROM requests GROUP BY request_id
),
b AS (SELECT model_id, l FROM r WHERE request_id IN (SELECT request_id FROM feedback WHERE label IS NOT NULL)),
g AS (SELECT model_id, hour, count(*) AS requests, avg(no_foo::int) AS null_ratio FROM r GROUP BY ALL),
x AS (SELECT DISTINCT model_id, l AS x FROM r),
gx AS (SELECT r.model_id, hour, x, count(*) FILTER (l <= x) / count(*) AS share FROM r JOIN x USING (model_id) GROUP BY ALL),
bx AS (SELECT b.model_id, x, count(*) FILTER (l <= x) / count(*) AS share FROM b JOIN x USING (model_id) GROUP BY ALL),
d AS (SELECT model_id, hour, max(abs(gx.share - bx.share)) AS drift FROM gx JOIN bx USING (model_id, x) GROUP BY ALL)
SELECT model_id, hour, requests, null_ratio,
       (SELECT count(*) FROM b WHERE b.model_id = g.model_id) AS baseline, drift
FROM g LEFT JOIN d USING (model_id, hour)
