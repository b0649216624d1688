SELECT request_id, any_value(submitted_at) AS submitted_at,
       CAST(coalesce(length(any_value(foo)), 0) AS DOUBLE) AS result
FROM requests WHERE NOT rejected GROUP BY request_id
