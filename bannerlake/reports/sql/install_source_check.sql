WITH judged AS (
    SELECT source,
        CASE WHEN install_timestamp IS NULL THEN 'untimed' WHEN max(is_clicked) > 0 THEN 'click'
            WHEN count(event_timestamp) > 0 THEN 'view' ELSE 'none' END AS evidence
    FROM loaded_installs i LEFT JOIN timed_impressions s
        ON i.user_id = s.user_id AND event_timestamp BETWEEN install_timestamp - INTERVAL 168 HOURS
            AND install_timestamp
    GROUP BY i.user_id, install_timestamp, source
)
SELECT source, evidence, count(*) AS installs, count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share
FROM judged GROUP BY source, evidence
