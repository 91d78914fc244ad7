-- The feeds typed, and the tables that the loads make of them.
typed_impressions AS (
    SELECT * REPLACE (READ_TIME(event_timestamp) AS event_timestamp, READ_FLAG(is_clicked) AS is_clicked)
    FROM raw_impressions WHERE user_id IS NOT NULL
),
typed_late_impressions AS (
    SELECT * REPLACE (READ_TIME(event_timestamp) AS event_timestamp, READ_FLAG(is_clicked) AS is_clicked)
    FROM raw_impressions_late WHERE user_id IS NOT NULL
),
loaded_impressions AS (
    SELECT * FROM typed_impressions
    QUALIFY row_number() OVER (
        PARTITION BY banner_id, user_id, event_timestamp
        ORDER BY is_clicked DESC NULLS LAST, campaign_id, placement, device_type, os, geo) = 1
),
merged_impressions AS (
    SELECT * FROM (FROM typed_impressions UNION ALL FROM typed_late_impressions)
    QUALIFY row_number() OVER (
        PARTITION BY banner_id, user_id, event_timestamp
        ORDER BY is_clicked DESC NULLS LAST, campaign_id, placement, device_type, os, geo) = 1
),
timed_impressions AS (
    SELECT *, event_timestamp::DATE AS event_day FROM loaded_impressions WHERE event_timestamp IS NOT NULL
),
loaded_installs AS (
    SELECT * REPLACE (READ_TIME(install_timestamp) AS install_timestamp) FROM raw_installs WHERE user_id IS NOT NULL
),
distinct_installs AS (
    SELECT DISTINCT user_id, install_timestamp FROM loaded_installs WHERE install_timestamp IS NOT NULL
),
loaded_actions AS (
    SELECT * REPLACE (READ_TIME(session_start) AS session_start) FROM raw_actions WHERE user_id IS NOT NULL
),
labelled_actions AS (SELECT *, LABELS(actions) AS label_list FROM loaded_actions),
loaded_banners AS (
    SELECT * FROM raw_banners
    QUALIFY row_number() OVER (PARTITION BY banner_id
        ORDER BY creative_type, message, size, target_audience_segment) = 1
),
loaded_campaigns AS (
    SELECT * FROM (
        SELECT campaign_id, READ_MONEY(daily_budget) AS daily_budget,
            READ_DOTTED_DATE(start_date) AS start_date, READ_DOTTED_DATE(end_date) AS end_date
        FROM raw_campaigns)
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY daily_budget, start_date, end_date) = 1
),
measured_campaigns AS (
    SELECT *, UNIT_COST(daily_budget, impressions, 1000) AS calculated_cpm,
        UNIT_COST(daily_budget, clicks, 1) AS calculated_cpc
    FROM (
        SELECT c.*, count(i.user_id) AS impressions, coalesce(sum(is_clicked), 0)::BIGINT AS clicks
        FROM loaded_campaigns c LEFT JOIN loaded_impressions i USING (campaign_id) GROUP BY ALL)
),
loaded_users AS (
    SELECT * REPLACE (READ_TIME(date_create)::DATE AS date_create, READ_TIME(date_end)::DATE AS date_end)
    FROM raw_users WHERE user_id IS NOT NULL
),
next_users AS (
    SELECT * REPLACE (READ_TIME(date_create)::DATE AS date_create, READ_TIME(date_end)::DATE AS date_end)
    FROM raw_users_next WHERE user_id IS NOT NULL
),
profiles AS (
    SELECT * FROM loaded_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY segment, tariff, date_create, date_end) = 1
),
next_profiles AS (
    SELECT * FROM next_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY segment, tariff, date_create, date_end) = 1
),
-- Every prepared row of a refresh: its table, the id in its first column, and whether it breaks a rule.
prepared_rows AS (
    SELECT 'fct_banners' AS table_name, banner_id AS id,
        TOO_LONG(banner_id, 50) OR TOO_LONG(campaign_id, 50) OR TOO_LONG(user_id, 50) OR TOO_LONG(placement, 100)
        OR TOO_LONG(device_type, 50) OR TOO_LONG(os, 50) OR TOO_LONG(geo, 50) AS is_bad
    FROM loaded_impressions
    UNION ALL SELECT 'installs', user_id, TOO_LONG(user_id, 50) OR TOO_LONG(source, 100) FROM loaded_installs
    UNION ALL SELECT 'fct_actions', user_id, TOO_LONG(user_id, 50) FROM loaded_actions
    UNION ALL SELECT 'cd_banner', banner_id,
        banner_id IS NULL OR TOO_LONG(banner_id, 50) OR TOO_LONG(creative_type, 50) OR TOO_LONG(size, 50)
        OR TOO_LONG(target_audience_segment, 100)
    FROM loaded_banners
    UNION ALL SELECT 'cd_campaign', campaign_id,
        campaign_id IS NULL OR TOO_LONG(campaign_id, 50)
        OR daily_budget IS NOT NULL
            AND (CENTS(daily_budget) IS NULL OR calculated_cpm IS NULL OR calculated_cpc IS NULL)
    FROM measured_campaigns
    UNION ALL SELECT 'cd_user', user_id,
        count(*) OVER (PARTITION BY user_id) > 1
        OR TOO_LONG(user_id, 50) OR TOO_LONG(segment, 50) OR TOO_LONG(tariff, 50)
    FROM loaded_users
),
refresh_audit AS (
    SELECT * EXCLUDE (step),
        CASE WHEN sum(bad_rows) OVER (ORDER BY step) > bad_rows THEN 'skipped'
            WHEN bad_rows > 0 THEN 'failed' ELSE 'loaded' END AS status
    FROM (
        SELECT step, table_name, rows_read, rows_with_user, count(is_bad) AS rows_prepared,
            count(*) FILTER (is_bad) AS bad_rows
        FROM (
            SELECT 1 AS step, 'fct_banners' AS table_name, count(*) AS rows_read, count(user_id) AS rows_with_user
            FROM raw_impressions
            UNION ALL SELECT 2, 'installs', count(*), count(user_id) FROM raw_installs
            UNION ALL SELECT 3, 'fct_actions', count(*), count(user_id) FROM raw_actions
            UNION ALL SELECT 4, 'cd_banner', count(*), NULL FROM raw_banners
            UNION ALL SELECT 5, 'cd_campaign', count(*), NULL FROM raw_campaigns
            UNION ALL SELECT 6, 'cd_user', count(*), count(user_id) FROM raw_users
        ) LEFT JOIN prepared_rows USING (table_name)
        GROUP BY ALL)
)
