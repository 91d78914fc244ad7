SELECT campaign_id, (row_number() OVER (PARTITION BY campaign_id ORDER BY clicked DESC, impressions, banner_id))::INT
    AS place,
    banner_id, message, impressions, clicked
FROM (
    SELECT campaign_id, banner_id, count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked
    FROM loaded_impressions WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL GROUP BY ALL)
LEFT JOIN loaded_banners USING (banner_id)
QUALIFY place <= 3
