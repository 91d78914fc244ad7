SELECT creative_type, size, count(DISTINCT b.banner_id) AS banners, count(DISTINCT i.banner_id) AS banners_shown,
    count(user_id) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked,
    clicked / nullif(impressions, 0) AS click_rate
FROM loaded_banners b LEFT JOIN loaded_impressions i ON b.banner_id = i.banner_id
WHERE b.banner_id IS NOT NULL GROUP BY creative_type, size
