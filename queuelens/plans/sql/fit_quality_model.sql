WITH ll AS (
    SELECT request_id, label FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY labeled_at DESC, label DESC, source) AS rn
        FROM feedback WHERE label IS NOT NULL) WHERE rn = 1
),
t AS (
    SELECT CAST(coalesce(length(any_value(r.foo)), 0) AS DOUBLE) AS x, any_value(ll.label) AS y
    FROM requests r JOIN ll USING (request_id) GROUP BY r.request_id
),
f AS (SELECT count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM t)
SELECT f.n, f.intercept, f.slope, sqrt(avg(power(t.y - (f.intercept + f.slope * t.x), 2))) AS rmse
FROM t, f GROUP BY f.n, f.intercept, f.slope
