WITH r AS (
    SELECT request_id, any_value(foo) AS foo, any_value(submitted_at) AS submitted_at
    FROM requests WHERE model_id IN (201, 202) GROUP BY request_id
),
d AS (
    SELECT r.submitted_at,
           (b.intercept + b.slope * coalesce(length(r.foo), 0)) - (a.intercept + a.slope * coalesce(length(r.foo), 0)) AS d
    FROM r, (SELECT * FROM models WHERE model_id = 201) a, (SELECT * FROM models WHERE model_id = 202) b
)
SELECT make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 3600000000)) AS hour, count(*) AS n, avg(d) AS mean_diff, max(abs(d)) AS max_abs_diff
FROM d GROUP BY 1
