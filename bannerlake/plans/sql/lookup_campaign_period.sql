SELECT * FROM loaded_impressions
WHERE campaign_id = 'C1000' AND event_timestamp >= '2024-04-08' AND event_timestamp < '2024-04-22'
