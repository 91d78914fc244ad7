SELECT grouping(placement, device_type, os, geo)::INT AS rolled_up, placement, device_type, os, geo,
    count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked, count(DISTINCT user_id) AS reach,
    clicked / impressions AS click_rate
FROM loaded_impressions GROUP BY CUBE (placement, device_type, os, geo) HAVING impressions > 0
