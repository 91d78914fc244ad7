WITH pairs AS (
    SELECT campaign_id, banner_id, count(*) AS n, count(*) FILTER (is_clicked > 0) AS k
    FROM loaded_impressions WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL GROUP BY ALL
), campaigns AS (
    SELECT campaign_id, sum(n) AS all_n, sum(k) AS all_k, sum(k) / sum(n) AS p FROM pairs GROUP BY ALL
)
SELECT campaign_id, banner_id, n AS impressions, k / n AS click_rate, (all_n - n)::BIGINT AS other_impressions,
    (all_k - k) / nullif(all_n - n, 0) AS other_rate,
    CASE WHEN all_n > n AND p > 0 AND p < 1
        THEN (click_rate - other_rate) / sqrt(p * (1 - p) * (1 / n + 1 / other_impressions)) END AS z_score
FROM pairs JOIN campaigns USING (campaign_id)
