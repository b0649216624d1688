WITH RECURSIVE r AS (
    SELECT request_id, any_value(retry_of) AS retry_of FROM requests GROUP BY request_id
),
walk(start, cur, depth, path) AS (
    SELECT request_id, request_id, 0, [request_id] FROM r
    UNION ALL
    SELECT w.start, n.retry_of, w.depth + 1, list_append(w.path, n.retry_of)
    FROM walk w
    JOIN r n ON n.request_id = w.cur
    JOIN r p ON p.request_id = n.retry_of
    WHERE NOT list_contains(w.path, n.retry_of)
),
last AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
),
chains AS (
    SELECT l.start AS request_id,
           EXISTS (SELECT 1 FROM r k WHERE k.request_id = t.retry_of) AS cycle,
           l.cur, l.depth, t.retry_of AS end_link
    FROM last l JOIN r t ON t.request_id = l.cur
),
rc AS (
    SELECT request_id,
           CASE WHEN cycle THEN NULL ELSE cur END AS root_id,
           CASE WHEN cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS attempt,
           CASE WHEN cycle THEN false ELSE end_link IS NOT NULL END AS broken
    FROM chains
),
c AS (SELECT request_id, any_value(caller_id) AS caller_id FROM requests GROUP BY request_id)
SELECT c.caller_id, count(*) AS attempts, count(*) FILTER (WHERE rc.attempt > 0) AS retries,
       count(DISTINCT rc.root_id) AS logical_calls, count(*) / count(DISTINCT rc.root_id) AS amplification
FROM rc JOIN c USING (request_id) WHERE rc.root_id IS NOT NULL GROUP BY c.caller_id
