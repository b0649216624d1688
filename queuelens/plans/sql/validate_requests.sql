WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests
)
SELECT request_id, logged_at, reason IS NULL AS valid, reason FROM (
    SELECT t.request_id, t.logged_at,
        CASE WHEN rn > 1 THEN 'duplicate'
             WHEN NOT regexp_full_match(t.request_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'bad_id'
             WHEN m.model_id IS NULL THEN 'unknown_model'
             WHEN t.extra IS NOT NULL AND NOT CASE WHEN json_valid(t.extra) THEN json_type(t.extra) = 'OBJECT' ELSE false END THEN 'bad_extra'
             WHEN t.dequeued_at < t.submitted_at OR (t.rejected AND t.dequeued_at IS NOT NULL) THEN 'bad_times' END AS reason
    FROM t LEFT JOIN models m USING (model_id)
)
