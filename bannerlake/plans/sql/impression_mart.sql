SELECT i.*, creative_type, size, target_audience_segment, CENTS(daily_budget) AS daily_budget, segment, tariff,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL
        THEN event_timestamp::DATE BETWEEN start_date AND end_date END AS in_flight,
    CASE WHEN event_timestamp IS NOT NULL THEN EXISTS (
        FROM distinct_installs d WHERE d.user_id = i.user_id AND install_timestamp <= event_timestamp) END AS had_app
FROM loaded_impressions i
LEFT JOIN loaded_banners USING (banner_id)
LEFT JOIN loaded_campaigns USING (campaign_id)
LEFT JOIN profiles USING (user_id)
