WITH suspects AS (
    SELECT user_id FROM timed_impressions WHERE is_clicked > 0
    QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE INTERVAL 60 SECONDS PRECEDING) >= 5
), counted AS (
    SELECT *, clicks - suspect_clicks AS valid_clicks
    FROM (
        SELECT *, (
            SELECT coalesce(sum(is_clicked), 0)::BIGINT FROM loaded_impressions i
            WHERE i.campaign_id = c.campaign_id AND user_id IN (FROM suspects)) AS suspect_clicks
        FROM measured_campaigns c WHERE campaign_id IS NOT NULL)
)
SELECT campaign_id, clicks, suspect_clicks, calculated_cpc, UNIT_COST(daily_budget, valid_clicks, 1) AS valid_cpc
FROM counted
