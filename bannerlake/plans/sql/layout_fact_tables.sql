SELECT table_name, happened::DATE AS event_day, count(*) AS stored_rows, count(DISTINCT user_id) AS distinct_users,
    min(happened) AS first_time, max(happened) AS last_time
FROM (
    SELECT 'fct_banners' AS table_name, user_id, event_timestamp AS happened FROM loaded_impressions
    UNION ALL SELECT 'installs', user_id, install_timestamp FROM loaded_installs
    UNION ALL SELECT 'fct_actions', user_id, session_start FROM loaded_actions)
GROUP BY ALL
