SELECT run_id, epoch_id, count(*) AS rows, count(DISTINCT request_id) AS requests,
       count(DISTINCT partition_id) AS partitions, min(replied_at) AS first_replied_at, max(replied_at) AS last_replied_at
FROM replies GROUP BY 1, 2
