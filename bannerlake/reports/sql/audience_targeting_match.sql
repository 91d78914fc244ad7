SELECT *, clicked / impressions AS click_rate,
    impressions / sum(impressions) OVER (PARTITION BY campaign_id) AS delivery_share
FROM (
    SELECT campaign_id,
        CASE WHEN segment IS NULL OR target_audience_segment IS NULL THEN 'unknown'
            WHEN segment = target_audience_segment THEN 'on_target' ELSE 'off_target' END AS targeting,
        count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked, count(DISTINCT user_id) AS reach
    FROM loaded_impressions LEFT JOIN loaded_banners USING (banner_id) LEFT JOIN profiles USING (user_id)
    GROUP BY ALL)
