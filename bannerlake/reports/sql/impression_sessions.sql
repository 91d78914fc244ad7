WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS gap
    FROM timed_impressions
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id
        ORDER BY event_timestamp) AS n
    FROM gaps
)
SELECT user_id, n::INT AS session_no, min(event_timestamp) AS first_time, max(event_timestamp) AS last_time,
    count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked, count(DISTINCT campaign_id) AS campaigns
FROM numbered GROUP BY ALL
