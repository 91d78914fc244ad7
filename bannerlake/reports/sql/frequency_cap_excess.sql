SELECT campaign_id, count(*) AS impressions, count(*) FILTER (earlier >= 3) AS excess_impressions,
    count(*) FILTER (earlier >= 3 AND is_clicked > 0) AS excess_clicked,
    count(DISTINCT user_id) FILTER (earlier >= 3) AS excess_users, excess_impressions / impressions AS excess_share
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id, campaign_id ORDER BY event_timestamp
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
    FROM timed_impressions WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id
