WITH shown AS (
    SELECT * FROM (
        SELECT banner_id, user_id, campaign_id, READ_TIME(event_timestamp) AS shown_at, READ_FLAG(is_clicked) AS flag
        FROM exported_impressions WHERE user_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY banner_id, user_id, shown_at ORDER BY flag DESC NULLS LAST, campaign_id) = 1
), campaign_text AS (
    SELECT record['campaign_id'] AS campaign_id, record['daily_budget'] AS budget,
        record['start_date'] AS first_day, record['end_date'] AS last_day
    FROM accepted_records WHERE table_name = 'cd_campaign'
), campaigns AS (
    SELECT campaign_id, READ_MONEY(budget) AS daily_budget,
        READ_DOTTED_DATE(first_day) AS start_date, READ_DOTTED_DATE(last_day) AS end_date
    FROM campaign_text
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY daily_budget, start_date, end_date) = 1
)
SELECT * REPLACE (CENTS(daily_budget) AS daily_budget),
    UNIT_COST(daily_budget, impressions, 1000) AS calculated_cpm,
    UNIT_COST(daily_budget, clicks, 1) AS calculated_cpc,
    DATE '2024-06-01' AS processing_date
FROM (
    SELECT c.*, count(user_id) AS impressions, coalesce(sum(flag), 0)::BIGINT AS clicks
    FROM campaigns c LEFT JOIN shown USING (campaign_id) GROUP BY ALL)
