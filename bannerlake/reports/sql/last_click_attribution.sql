SELECT i.user_id, install_timestamp, banner_id, campaign_id, event_timestamp AS click_timestamp,
    (epoch_us(install_timestamp) - epoch_us(event_timestamp)) // 1000000 AS delay_seconds
FROM distinct_installs i LEFT JOIN timed_impressions c
    ON i.user_id = c.user_id AND is_clicked > 0
    AND event_timestamp BETWEEN install_timestamp - INTERVAL 168 HOURS AND install_timestamp
QUALIFY row_number() OVER (PARTITION BY i.user_id, install_timestamp ORDER BY event_timestamp DESC, banner_id) = 1
