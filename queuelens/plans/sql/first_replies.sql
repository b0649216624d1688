SELECT request_id, run_id, result, replied_at, reply_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY replied_at, result IS NULL, result) AS rn,
           count(*) OVER (PARTITION BY request_id) AS reply_rows
    FROM replies) WHERE rn = 1
