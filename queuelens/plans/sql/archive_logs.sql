SELECT 'requests' AS table_name, hour, count(*) AS rows, sum(n - 1)::BIGINT AS copies, count(DISTINCT request_id) AS ids
FROM (SELECT *, date_trunc('hour', submitted_at) AS hour, count(*) AS n FROM requests GROUP BY ALL) GROUP BY hour
UNION ALL
SELECT 'replies' AS table_name, hour, count(*) AS rows, sum(n - 1)::BIGINT AS copies, count(DISTINCT request_id) AS ids
FROM (SELECT *, date_trunc('hour', replied_at) AS hour, count(*) AS n FROM replies GROUP BY ALL) GROUP BY hour
UNION ALL
SELECT 'feedback' AS table_name, hour, count(*) AS rows, sum(n - 1)::BIGINT AS copies, count(DISTINCT request_id) AS ids
FROM (SELECT *, date_trunc('hour', labeled_at) AS hour, count(*) AS n FROM feedback GROUP BY ALL) GROUP BY hour
