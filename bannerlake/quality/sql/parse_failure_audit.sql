WITH cells(feed, column_name, cell, is_read) AS (
    SELECT 'raw_impressions', 'event_timestamp', event_timestamp, READ_TIME(event_timestamp) IS NOT NULL
    FROM raw_impressions
    UNION ALL SELECT 'raw_impressions', 'is_clicked', is_clicked, READ_FLAG(is_clicked) IS NOT NULL FROM raw_impressions
    UNION ALL SELECT 'raw_installs', 'install_timestamp', install_timestamp, READ_TIME(install_timestamp) IS NOT NULL
    FROM raw_installs
    UNION ALL SELECT 'raw_actions', 'session_start', session_start, READ_TIME(session_start) IS NOT NULL
    FROM raw_actions
    UNION ALL SELECT 'raw_campaigns', 'daily_budget', daily_budget, READ_MONEY(daily_budget) IS NOT NULL
    FROM raw_campaigns
    UNION ALL SELECT 'raw_campaigns', 'start_date', start_date, READ_DOTTED_DATE(start_date) IS NOT NULL
    FROM raw_campaigns
    UNION ALL SELECT 'raw_campaigns', 'end_date', end_date, READ_DOTTED_DATE(end_date) IS NOT NULL FROM raw_campaigns
    UNION ALL SELECT 'raw_users', 'date_create', date_create, READ_TIME(date_create) IS NOT NULL FROM raw_users
    UNION ALL SELECT 'raw_users', 'date_end', date_end, READ_TIME(date_end) IS NOT NULL FROM raw_users
), typed_columns(feed, column_name) AS (
    SELECT 'raw_impressions', unnest(['event_timestamp', 'is_clicked'])
    UNION ALL SELECT 'raw_installs', 'install_timestamp'
    UNION ALL SELECT 'raw_actions', 'session_start'
    UNION ALL SELECT 'raw_campaigns', unnest(['daily_budget', 'start_date', 'end_date'])
    UNION ALL SELECT 'raw_users', unnest(['date_create', 'date_end'])
)
SELECT feed, column_name,
    count(is_read) - count(cell) AS missing,
    count(cell) FILTER (NOT is_read) AS unreadable,
    count(*) FILTER (is_read) AS readable,
    first(cell ORDER BY uses DESC, cell) FILTER (cell IS NOT NULL AND NOT is_read) AS commonest_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, cell) AS uses FROM cells)
RIGHT JOIN typed_columns USING (feed, column_name)
GROUP BY ALL
