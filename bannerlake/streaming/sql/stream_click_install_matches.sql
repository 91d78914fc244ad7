SELECT user_id, install_timestamp, banner_id, event_timestamp AS click_timestamp,
    (epoch_us(install_timestamp) - epoch_us(event_timestamp)) // 1000000 AS delay_seconds
FROM distinct_installs JOIN timed_impressions USING (user_id)
WHERE is_clicked > 0 AND event_timestamp BETWEEN install_timestamp - INTERVAL 24 HOURS AND install_timestamp
