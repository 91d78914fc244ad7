WITH booked AS (
    SELECT campaign_id, daily_budget,
        start_date + unnest(range(least(end_date + 1, DATE '2024-06-01') - start_date))::INT AS event_day
    FROM loaded_campaigns WHERE campaign_id IS NOT NULL AND start_date <= end_date
), idle AS (
    SELECT *, event_day - row_number() OVER (PARTITION BY campaign_id ORDER BY event_day)::INT AS run
    FROM booked ANTI JOIN timed_impressions USING (campaign_id, event_day)
)
SELECT campaign_id, min(event_day) AS first_day, max(event_day) AS last_day,
    count(*)::INT AS idle_days, daily_budget::DOUBLE * count(*) AS idle_budget
FROM idle GROUP BY campaign_id, daily_budget, run
