SELECT *, clicked / impressions AS click_rate,
    impressions / sum(impressions) OVER (PARTITION BY placement) AS traffic_share
FROM (
    SELECT placement, isodow(event_timestamp)::INT AS day_of_week, hour(event_timestamp)::INT AS hour_of_day,
        count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked
    FROM timed_impressions GROUP BY ALL)
