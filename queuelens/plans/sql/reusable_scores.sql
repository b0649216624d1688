WITH f AS (
    SELECT request_id, replied_at, result FROM replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result IS NULL, result) = 1
),
r AS (
    SELECT DISTINCT q.request_id, q.model_id, q.foo, q.submitted_at, f.replied_at, f.result
    FROM requests q LEFT JOIN f USING (request_id) WHERE NOT q.rejected
),
s AS (
    SELECT a.request_id, b.result AS source
    FROM r a JOIN r b ON a.model_id = b.model_id AND coalesce('t' || a.foo, '') = coalesce('t' || b.foo, '')
        AND a.request_id <> b.request_id AND b.result IS NOT NULL AND b.replied_at <= a.submitted_at
    QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY b.replied_at DESC, b.result) = 1
)
SELECT model_id, count(*) AS requests, count(source) AS reusable, count(*) FILTER (result <> source) AS differing,
    coalesce(sum(epoch_us(replied_at) - epoch_us(submitted_at)) FILTER (source IS NOT NULL), 0)::BIGINT AS saved_us
FROM r LEFT JOIN s USING (request_id) GROUP BY model_id
