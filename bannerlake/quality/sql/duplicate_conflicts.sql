SELECT banner_id, user_id, event_timestamp, count(*) AS copies,
    count(DISTINCT (campaign_id, placement, device_type, os, geo, is_clicked)) AS versions,
    count(DISTINCT [campaign_id]) > 1 AS campaign_conflict, count(DISTINCT [is_clicked]) > 1 AS click_conflict
FROM typed_impressions GROUP BY ALL HAVING versions > 1
