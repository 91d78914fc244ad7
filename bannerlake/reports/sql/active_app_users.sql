WITH active AS (
    SELECT DISTINCT user_id, session_start::DATE AS active_day FROM loaded_actions WHERE session_start IS NOT NULL
)
SELECT event_day,
    count(DISTINCT user_id) FILTER (active_day = event_day) AS daily_users,
    count(DISTINCT user_id) FILTER (event_day - active_day < 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT active_day AS event_day FROM active)
JOIN active ON active_day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
