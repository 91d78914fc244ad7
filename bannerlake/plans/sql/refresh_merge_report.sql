WITH merged AS (
    SELECT *, false AS is_merged FROM (FROM merged_impressions INTERSECT FROM loaded_impressions)
    UNION ALL SELECT *, true FROM (FROM merged_impressions EXCEPT FROM loaded_impressions)
), campaigns AS (
    SELECT campaign_id, daily_budget, count(user_id) AS shown, coalesce(sum(is_clicked), 0)::BIGINT AS all_clicks
    FROM loaded_campaigns LEFT JOIN merged USING (campaign_id) GROUP BY ALL
), metrics AS (
    SELECT campaign_id, shown AS campaign_impressions, UNIT_COST(daily_budget, shown, 1000) AS calculated_cpm,
        UNIT_COST(daily_budget, all_clicks, 1) AS calculated_cpc
    FROM campaigns
), daily AS (
    SELECT campaign_id, event_timestamp::DATE AS event_day, count(*) AS impressions,
        coalesce(sum(is_clicked), 0)::BIGINT AS clicks, count(DISTINCT user_id) AS reach,
        count(*) FILTER (is_merged) AS merged_rows
    FROM merged GROUP BY ALL
)
SELECT * FROM daily LEFT JOIN metrics USING (campaign_id)
