SELECT * FROM (
    SELECT user_id, 'impression' AS kind, event_timestamp AS event_time, banner_id AS detail FROM loaded_impressions
    UNION ALL SELECT user_id, 'install', install_timestamp, source FROM loaded_installs
    UNION ALL SELECT user_id, 'action', session_start, actions FROM loaded_actions)
WHERE user_id IN (SELECT user_id FROM profiles WHERE date_end BETWEEN '2024-05-01' AND '2024-05-31')
