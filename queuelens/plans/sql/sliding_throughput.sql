WITH r AS (
    SELECT request_id, any_value(node) AS node, any_value(submitted_at) AS submitted_at, any_value(rejected) AS rejected
    FROM requests GROUP BY request_id
),
w AS (
    SELECT node, rejected, (epoch_us(submitted_at) - (epoch_us(submitted_at) % 10000000)) - k * 10000000 AS ws
    FROM r, range(0, 6) t(k)
)
SELECT node, make_timestamp(ws) AS window_start, count(*) AS requests, count(*) FILTER (WHERE NOT rejected) AS admitted
FROM w GROUP BY 1, 2
