WITH touches AS (
    SELECT campaign_id, user_id, install_timestamp,
        row_number() OVER (PARTITION BY user_id, install_timestamp ORDER BY event_timestamp, banner_id) AS place,
        count(*) OVER (PARTITION BY user_id, install_timestamp) AS places
    FROM distinct_installs JOIN timed_impressions USING (user_id)
    WHERE campaign_id IS NOT NULL AND event_timestamp BETWEEN install_timestamp - INTERVAL 168 HOURS
        AND install_timestamp
)
SELECT campaign_id, count(DISTINCT (user_id, install_timestamp)) AS touched_installs,
    count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = places) AS last_touch,
    fsum(1 / places) AS linear_credit
FROM touches GROUP BY ALL
