SELECT *,
    CASE WHEN in_flight > 0 THEN total_budget * 1000 / in_flight ELSE 0 END AS flight_cpm,
    CASE WHEN flight_clicks > 0 THEN total_budget / flight_clicks ELSE 0 END AS flight_cpc
FROM (
    SELECT campaign_id, (end_date - start_date + 1)::INT AS flight_days,
        daily_budget::DOUBLE * (end_date - start_date + 1) AS total_budget,
        count(*) FILTER (event_day < start_date) AS before_flight,
        count(*) FILTER (event_day BETWEEN start_date AND end_date) AS in_flight,
        count(*) FILTER (event_day > end_date) AS after_flight,
        coalesce(sum(is_clicked) FILTER (event_day BETWEEN start_date AND end_date), 0)::BIGINT AS flight_clicks
    FROM loaded_campaigns LEFT JOIN timed_impressions USING (campaign_id)
    WHERE campaign_id IS NOT NULL AND start_date <= end_date
    GROUP BY campaign_id, daily_budget, start_date, end_date)
