WITH s AS (
    SELECT node, greatest(epoch_us(started_at), epoch_us(TIMESTAMPTZ '2026-05-04 08:00:00+00')) AS s,
           least(coalesce(epoch_us(stopped_at), epoch_us(TIMESTAMPTZ '2026-05-04 12:00:00+00')), epoch_us(TIMESTAMPTZ '2026-05-04 12:00:00+00')) AS e
    FROM runs WHERE stop_reason IS NULL OR stop_reason <> 'invalid config'
),
c AS (SELECT * FROM s WHERE s < e),
i AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY node ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
    FROM (SELECT *, max(e) OVER (PARTITION BY node ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM c)
),
u AS (SELECT node, sum(len) AS up FROM (SELECT node, island, max(e) - min(s) AS len FROM i GROUP BY 1, 2) GROUP BY node),
n AS (
    SELECT node, count(*) FILTER (WHERE stop_reason IS NULL OR stop_reason <> 'invalid config') AS runs,
           count(*) FILTER (WHERE stop_reason = 'invalid config') AS failed_launches
    FROM runs GROUP BY node
)
SELECT n.node, n.runs, greatest(n.runs - 1, 0) AS restarts, n.failed_launches,
       CAST(coalesce(u.up, 0) AS BIGINT) AS uptime_us, CAST(14400000000 - coalesce(u.up, 0) AS BIGINT) AS downtime_us
FROM n LEFT JOIN u USING (node)
