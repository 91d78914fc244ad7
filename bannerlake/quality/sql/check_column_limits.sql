WITH limits(feeds, names, max_allowed) AS (VALUES
    (['raw_impressions', 'raw_impressions_late'],
        ['banner_id', 'campaign_id', 'user_id', 'device_type', 'os', 'geo'], 50),
    (['raw_impressions', 'raw_impressions_late'], ['placement'], 100),
    (['raw_installs', 'raw_actions'], ['user_id'], 50),
    (['raw_installs'], ['source'], 100),
    (['raw_banners'], ['banner_id', 'creative_type', 'size'], 50),
    (['raw_banners'], ['target_audience_segment'], 100),
    (['raw_campaigns', 'raw_campaigns_next'], ['campaign_id'], 50),
    (['raw_campaigns', 'raw_campaigns_next'], ['daily_budget'], NULL),
    (['raw_users', 'raw_users_next'], ['user_id', 'segment', 'tariff'], 50)
), cells AS (
    UNPIVOT (
        SELECT 'raw_impressions' AS feed, * FROM raw_impressions
        UNION ALL BY NAME SELECT 'raw_impressions_late' AS feed, * FROM raw_impressions_late
        UNION ALL BY NAME SELECT 'raw_installs' AS feed, * FROM raw_installs
        UNION ALL BY NAME SELECT 'raw_actions' AS feed, * FROM raw_actions
        UNION ALL BY NAME SELECT 'raw_banners' AS feed, * FROM raw_banners
        UNION ALL BY NAME SELECT 'raw_campaigns' AS feed, * FROM raw_campaigns
        UNION ALL BY NAME SELECT 'raw_campaigns_next' AS feed, * FROM raw_campaigns_next
        UNION ALL BY NAME SELECT 'raw_users' AS feed, * FROM raw_users
        UNION ALL BY NAME SELECT 'raw_users_next' AS feed, * FROM raw_users_next
    ) ON COLUMNS(* EXCLUDE (feed)) INTO NAME column_name VALUE cell
)
SELECT feed, column_name, max_allowed,
    (max(length(rtrim(cell, ' '))) FILTER (max_allowed IS NOT NULL))::INT AS longest,
    count(*) FILTER (CASE WHEN max_allowed IS NULL THEN abs(round(READ_MONEY(cell), 2)) >= 10000000000000
        ELSE TOO_LONG(cell, max_allowed) END) AS violations
FROM (SELECT feed, unnest(names) AS column_name, max_allowed FROM (SELECT unnest(feeds) AS feed, * FROM limits))
LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name, max_allowed
