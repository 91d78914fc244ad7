WITH earned AS (
    SELECT user_id, campaign_id, installed
    FROM (SELECT user_id, min(install_timestamp) AS installed FROM loaded_installs GROUP BY ALL)
    JOIN timed_impressions USING (user_id)
    WHERE is_clicked > 0 AND event_timestamp BETWEEN installed - INTERVAL 168 HOURS AND installed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, banner_id) = 1
), bought AS (
    SELECT * FROM earned e SEMI JOIN labelled_actions a
        ON e.user_id = a.user_id AND session_start >= installed AND list_contains(label_list, 'первый заказ')
), counts AS (
    SELECT campaign_id, daily_budget,
        (SELECT count(DISTINCT event_day) FROM timed_impressions i WHERE i.campaign_id = c.campaign_id) AS active_days,
        (SELECT count(*) FROM earned e WHERE e.campaign_id = c.campaign_id) AS installs,
        (SELECT count(*) FROM bought b WHERE b.campaign_id = c.campaign_id) AS buyers
    FROM loaded_campaigns c WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, active_days, daily_budget::DOUBLE * active_days AS spend, installs, buyers,
    CASE WHEN installs > 0 THEN spend / installs ELSE 0 END AS cost_per_install,
    CASE WHEN buyers > 0 THEN spend / buyers ELSE 0 END AS cost_per_buyer
FROM counts
