SELECT request_id, caller_id, model_id, node, foo, extra, retry_of, submitted_at, timeout_ms, rejected, dequeued_at, logged_at FROM requests
