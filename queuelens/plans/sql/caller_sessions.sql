WITH r AS (
    SELECT request_id, any_value(caller_id) AS caller_id, any_value(submitted_at) AS submitted_at FROM requests GROUP BY request_id
),
g AS (
    SELECT *, CASE WHEN lag(submitted_at) OVER w IS NULL
                     OR epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) > 30000000 THEN 1 ELSE 0 END AS new_s
    FROM r WINDOW w AS (PARTITION BY caller_id ORDER BY submitted_at, request_id)
),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY caller_id ORDER BY submitted_at, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT caller_id, min(submitted_at) AS session_start, max(submitted_at) + INTERVAL 30 SECOND AS session_end, count(*) AS requests
FROM s GROUP BY caller_id, sid
