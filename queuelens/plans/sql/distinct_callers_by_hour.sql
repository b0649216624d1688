SELECT make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 3600000000)) AS hour, count(DISTINCT caller_id) AS callers, count(*) AS requests
FROM (SELECT request_id, any_value(caller_id) AS caller_id, any_value(submitted_at) AS submitted_at FROM requests GROUP BY request_id)
GROUP BY 1
