SELECT received_at::DATE AS received_day,
    count(*) FILTER (micros <= 86400000000) AS on_time, count(*) FILTER (micros > 86400000000) AS late,
    count(*) FILTER (micros IS NULL) AS untimed, floor(max(micros) * 0.000001)::BIGINT AS max_delay_seconds
FROM (
    SELECT received_at, epoch_us(received_at) - epoch_us(READ_TIME(event_timestamp)) AS micros
    FROM exported_impressions JOIN export_files USING (file_id) WHERE user_id IS NOT NULL)
GROUP BY ALL
