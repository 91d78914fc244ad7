SELECT table_name, column_name, missing_id, count(*) AS fact_rows, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT 'fct_banners', 'banner_id', banner_id, event_timestamp FROM loaded_impressions
    ANTI JOIN raw_banners USING (banner_id)
    UNION ALL SELECT 'fct_banners', 'campaign_id', campaign_id, event_timestamp
    FROM loaded_impressions ANTI JOIN raw_campaigns USING (campaign_id)
    UNION ALL SELECT 'fct_banners', 'user_id', user_id, event_timestamp FROM loaded_impressions
    ANTI JOIN raw_users USING (user_id)
    UNION ALL SELECT 'installs', 'user_id', user_id, install_timestamp FROM loaded_installs
    ANTI JOIN raw_users USING (user_id)
    UNION ALL SELECT 'fct_actions', 'user_id', user_id, session_start FROM loaded_actions
    ANTI JOIN raw_users USING (user_id)
) AS orphans(table_name, column_name, missing_id, seen)
WHERE missing_id IS NOT NULL GROUP BY ALL
