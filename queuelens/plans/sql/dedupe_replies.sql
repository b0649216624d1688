SELECT DISTINCT request_id, run_id, epoch_id, partition_id, result, submitted_at, replied_at, logged_at FROM replies
