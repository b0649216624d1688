SELECT request_id, foo, CAST(length(foo) AS INTEGER) AS foo_length FROM requests
