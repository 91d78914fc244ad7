SELECT *, (sum(new_users) OVER (PARTITION BY campaign_id ORDER BY event_day))::BIGINT AS total_reach
FROM (
    SELECT campaign_id, event_day, count(DISTINCT user_id) AS daily_reach,
        count(DISTINCT user_id) FILTER (event_day = first_day) AS new_users
    FROM (SELECT *, min(event_day) OVER (PARTITION BY campaign_id, user_id) AS first_day FROM timed_impressions)
    WHERE campaign_id IS NOT NULL GROUP BY campaign_id, event_day)
