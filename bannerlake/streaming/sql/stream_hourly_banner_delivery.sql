SELECT date_trunc('hour', event_timestamp) AS hour_start, banner_id, count(*) AS impressions,
    count(*) FILTER (is_clicked > 0) AS clicked
FROM timed_impressions GROUP BY ALL
