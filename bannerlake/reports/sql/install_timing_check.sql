WITH credited AS (
    SELECT campaign_id, placement, (epoch_us(install_timestamp) - epoch_us(event_timestamp)) // 1000000 AS delay
    FROM distinct_installs JOIN timed_impressions USING (user_id)
    WHERE is_clicked > 0 AND event_timestamp BETWEEN install_timestamp - INTERVAL 168 HOURS AND install_timestamp
    QUALIFY row_number() OVER (PARTITION BY user_id, install_timestamp ORDER BY event_timestamp DESC, banner_id) = 1
)
SELECT campaign_id, placement, count(*) AS installs,
    count(*) FILTER (delay < 30) AS too_soon, count(*) FILTER (delay > 86400) AS too_late,
    (too_soon + too_late) / installs AS suspect_share
FROM credited GROUP BY campaign_id, placement
