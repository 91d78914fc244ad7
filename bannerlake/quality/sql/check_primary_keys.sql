SELECT feed, key_value, count(*) AS row_count, (key_value IS NULL) <> (feed LIKE 'raw_users%') AS blocks_load
FROM (
    SELECT 'raw_banners' AS feed, banner_id AS key_value FROM raw_banners
    UNION ALL SELECT 'raw_campaigns', campaign_id FROM raw_campaigns
    UNION ALL SELECT 'raw_users', user_id FROM raw_users
    UNION ALL SELECT 'raw_campaigns_next', campaign_id FROM raw_campaigns_next
    UNION ALL SELECT 'raw_users_next', user_id FROM raw_users_next)
GROUP BY feed, key_value HAVING key_value IS NULL OR count(*) > 1
