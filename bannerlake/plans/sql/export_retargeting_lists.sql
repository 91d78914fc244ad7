SELECT nullif(campaign_id, '') AS campaign_id, nullif(user_id, '') AS user_id, nullif(segment, '') AS segment,
    count(*) AS clicked, max(event_timestamp) AS last_click,
    nullif(list(banner_id ORDER BY event_timestamp DESC, banner_id)[1], '') AS banner_id
FROM timed_impressions JOIN loaded_campaigns USING (campaign_id) JOIN profiles USING (user_id)
WHERE is_clicked > 0 AND event_day < '2024-06-01' AND DATE '2024-06-01' BETWEEN start_date AND end_date
    AND coalesce(date_end >= '2024-06-01', true)
    AND user_id NOT IN (SELECT user_id FROM loaded_installs UNION SELECT user_id FROM loaded_actions)
GROUP BY ALL
