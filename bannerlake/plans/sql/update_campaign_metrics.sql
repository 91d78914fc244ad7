WITH campaigns AS (
    SELECT campaign_id, min(READ_MONEY(daily_budget)) AS budget FROM raw_campaigns_next
    WHERE campaign_id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT *,
        (SELECT count(*) FROM merged_impressions i WHERE i.campaign_id = c.campaign_id) AS impressions,
        (SELECT coalesce(sum(is_clicked), 0)::BIGINT FROM merged_impressions i
            WHERE i.campaign_id = c.campaign_id) AS clicks,
        (SELECT count(*) FROM loaded_impressions i WHERE i.campaign_id = c.campaign_id) AS old_impressions,
        (SELECT coalesce(sum(is_clicked), 0)::BIGINT FROM loaded_impressions i
            WHERE i.campaign_id = c.campaign_id) AS old_clicks
    FROM campaigns c
)
SELECT campaign_id, CENTS(budget) AS daily_budget, impressions, clicks,
    UNIT_COST(budget, impressions, 1000) AS calculated_cpm, UNIT_COST(budget, clicks, 1) AS calculated_cpc,
    impressions - old_impressions AS impressions_change, clicks - old_clicks AS clicks_change
FROM totals
