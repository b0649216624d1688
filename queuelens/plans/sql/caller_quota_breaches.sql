SELECT caller_id, time_bucket(INTERVAL 1 minute, submitted_at) AS minute,
       count(DISTINCT request_id) AS requests, count(DISTINCT request_id) - 10 AS over_quota
FROM requests
GROUP BY ALL
HAVING count(DISTINCT request_id) > 10
