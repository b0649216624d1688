SELECT request_id, any_value(submitted_at) AS submitted_at,
       CAST(coalesce(length(any_value(foo)), 0) AS DOUBLE) AS result
FROM requests r
WHERE NOT rejected AND NOT EXISTS (SELECT 1 FROM replies p WHERE p.request_id = r.request_id)
GROUP BY request_id
