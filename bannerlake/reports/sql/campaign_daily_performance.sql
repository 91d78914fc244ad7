SELECT campaign_id, event_day, impressions, clicks, reach,
    daily_budget::DOUBLE * 1000 / impressions AS cpm,
    CASE WHEN clicks > 0 THEN daily_budget::DOUBLE / clicks ELSE 0 END AS cpc,
    CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN event_day BETWEEN start_date AND end_date END
        AS in_flight
FROM (
    SELECT campaign_id, event_day, count(*) AS impressions, coalesce(sum(is_clicked), 0)::BIGINT AS clicks,
        count(DISTINCT user_id) AS reach
    FROM timed_impressions GROUP BY ALL)
JOIN loaded_campaigns USING (campaign_id)
