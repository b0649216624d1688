SELECT table_name, make_timestamp(epoch_us(logged_at) - (epoch_us(logged_at) % 3600000000)) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE delay > 60000000) AS late_rows, max(delay) AS max_delay_us
FROM (
    SELECT 'requests' AS table_name, logged_at, epoch_us(logged_at) - epoch_us(submitted_at) AS delay FROM requests
    UNION ALL
    SELECT 'replies', logged_at, epoch_us(logged_at) - epoch_us(replied_at) FROM replies
) GROUP BY 1, 2
