WITH used(table_name, column_name, id) AS (
    SELECT 'fct_banners', 'banner_id', banner_id FROM loaded_impressions
    UNION ALL SELECT 'fct_banners', 'campaign_id', campaign_id FROM loaded_impressions
    UNION ALL SELECT 'fct_banners', 'user_id', user_id FROM loaded_impressions
    UNION ALL SELECT 'installs', 'user_id', user_id FROM loaded_installs
    UNION ALL SELECT 'fct_actions', 'user_id', user_id FROM loaded_actions
), known(column_name, id) AS (
    SELECT 'banner_id', banner_id FROM raw_banners
    UNION SELECT 'campaign_id', campaign_id FROM raw_campaigns
    UNION SELECT 'user_id', user_id FROM raw_users
), orphans AS (
    SELECT table_name, column_name, id AS missing_id, count(*) AS fact_rows
    FROM used ANTI JOIN known USING (column_name, id) GROUP BY ALL
)
SELECT o.*, min(k.id) AS likely_id, count(*) AS candidates
FROM orphans o JOIN known k ON o.column_name = k.column_name AND lower(trim(missing_id, ' ')) = lower(trim(k.id, ' '))
GROUP BY ALL
