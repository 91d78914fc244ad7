SELECT least(exposure, 20)::INT AS exposure_no, count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked,
    clicked / impressions AS click_rate
FROM (
    SELECT is_clicked, row_number() OVER (PARTITION BY user_id, campaign_id
        ORDER BY event_timestamp, banner_id) AS exposure
    FROM timed_impressions WHERE campaign_id IS NOT NULL)
GROUP BY exposure_no
