SELECT user_id, max(burst) AS peak_clicks, first(event_timestamp ORDER BY burst DESC, event_timestamp) AS peak_time,
    count(*) AS clicked, count(DISTINCT campaign_id) AS campaigns
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE INTERVAL 60 SECONDS PRECEDING) AS burst
    FROM timed_impressions WHERE is_clicked > 0)
GROUP BY user_id HAVING peak_clicks >= 5
