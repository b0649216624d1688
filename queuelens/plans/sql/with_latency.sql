SELECT request_id, submitted_at, replied_at, epoch_us(replied_at) - epoch_us(submitted_at) AS latency_us FROM replies
