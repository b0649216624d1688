WITH r AS (
    SELECT request_id, any_value(model_id) AS model_id, any_value(submitted_at) AS submitted_at FROM requests GROUP BY request_id
),
v AS (
    SELECT r.model_id, r.submitted_at,
        CASE WHEN m.model_id IS NULL THEN 'unknown_model'
             WHEN NOT CASE WHEN json_valid(m.feature_schema) THEN coalesce(json_extract_string(m.feature_schema, '$.type') = 'struct', false)
                       AND coalesce(json_type(m.feature_schema, '$.fields') = 'ARRAY', false) ELSE false END THEN 'bad_schema'
             WHEN r.submitted_at < m.deployed_at THEN 'not_deployed'
             WHEN m.retired_at IS NOT NULL AND m.retired_at <= r.submitted_at THEN 'retired' END AS reason
    FROM r LEFT JOIN models m USING (model_id)
)
SELECT model_id, reason, count(*) AS requests, min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM v WHERE reason IS NOT NULL GROUP BY 1, 2
