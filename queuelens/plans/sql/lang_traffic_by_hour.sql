SELECT make_timestamp(epoch_us(submitted_at) - (epoch_us(submitted_at) % 3600000000)) AS hour, CASE WHEN json_valid(extra) THEN CASE WHEN json_type(extra) = 'OBJECT' AND json_type(extra, '$.lang') = 'VARCHAR'
          THEN nullif(lower(trim(json_extract_string(extra, '$.lang'))), '') END END AS lang, count(*) AS requests
FROM (SELECT request_id, any_value(submitted_at) AS submitted_at, any_value(extra) AS extra FROM requests GROUP BY request_id)
GROUP BY 1, 2
