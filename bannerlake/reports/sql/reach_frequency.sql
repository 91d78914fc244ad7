SELECT campaign_id, sum(seen)::BIGINT AS impressions, count(*) AS reach,
    count(*) FILTER (seen >= 3) AS reach_3_plus, count(*) FILTER (seen >= 10) AS reach_10_plus,
    sum(seen) / count(*) AS mean_frequency, median(seen) AS median_frequency, max(seen) AS max_frequency
FROM (SELECT campaign_id, user_id, count(*) AS seen FROM loaded_impressions WHERE campaign_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
