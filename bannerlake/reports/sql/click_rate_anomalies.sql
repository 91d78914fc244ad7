WITH days AS (
    SELECT campaign_id, event_day, count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked
    FROM timed_impressions WHERE campaign_id IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT d.*, sum(b.clicked) / sum(b.impressions) AS baseline_rate
    FROM days d LEFT JOIN days b ON d.campaign_id = b.campaign_id AND d.event_day - b.event_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
    CASE WHEN baseline_rate > 0 AND baseline_rate < 1
        THEN round((clicked - impressions * baseline_rate) / sqrt(impressions * baseline_rate * (1 - baseline_rate)), 6)
    END AS z_score,
    coalesce(abs(z_score) > 3, false) AS unusual
FROM baselines
