WITH stored AS (
    SELECT *, user_id IN (SELECT user_id FROM profiles WHERE date_end < '2024-03-01') AS goes
    FROM (
        SELECT 'fct_banners' AS table_name, user_id, campaign_id, is_clicked FROM loaded_impressions
        UNION ALL SELECT 'installs', user_id, NULL, NULL FROM loaded_installs
        UNION ALL SELECT 'fct_actions', user_id, NULL, NULL FROM loaded_actions
        UNION ALL SELECT 'cd_user', user_id, NULL, NULL FROM profiles)
), campaigns AS (
    SELECT campaign_id, bool_or(goes) AS changes, sum(is_clicked) FILTER (NOT goes) AS clicks
    FROM loaded_campaigns LEFT JOIN stored USING (campaign_id) GROUP BY ALL
)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_affected,
    count(*) FILTER (NOT goes) AS rows_after, count(DISTINCT user_id) FILTER (goes) AS users_erased,
    CASE WHEN table_name = 'fct_banners' THEN coalesce(sum(is_clicked) FILTER (NOT goes), 0)::BIGINT END AS clicks_after
FROM (VALUES ('fct_banners'), ('installs'), ('fct_actions'), ('cd_user')) names(table_name)
LEFT JOIN stored USING (table_name) GROUP BY table_name
UNION ALL SELECT 'cd_campaign', count(*), count(*) FILTER (changes), count(*), 0, coalesce(sum(clicks), 0)::BIGINT
FROM campaigns
