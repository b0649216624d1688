WITH c AS (
    SELECT make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 3600000000)) AS hour, caller_id, count(*) AS requests
    FROM (SELECT request_id, any_value(caller_id) AS caller_id, any_value(submitted_at) AS submitted_at FROM requests GROUP BY request_id)
    GROUP BY 1, 2
)
SELECT hour, CAST(rk AS INTEGER) AS rank, caller_id, requests FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY requests DESC, caller_id) AS rk FROM c
) WHERE rk <= 10
