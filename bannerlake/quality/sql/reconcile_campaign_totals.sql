WITH totals AS (
    SELECT campaign_id,
        EXISTS (FROM raw_campaigns r WHERE r.campaign_id = c.campaign_id) AS listed,
        (SELECT count(*) FROM raw_impressions r WHERE r.campaign_id IS NOT DISTINCT FROM c.campaign_id) AS raw_rows,
        (SELECT count(user_id) FROM raw_impressions r
            WHERE r.campaign_id IS NOT DISTINCT FROM c.campaign_id) AS with_user,
        (SELECT count(*) FROM loaded_impressions i
            WHERE i.campaign_id IS NOT DISTINCT FROM c.campaign_id) AS impressions,
        (SELECT sum(is_clicked) FROM loaded_impressions i
            WHERE i.campaign_id IS NOT DISTINCT FROM c.campaign_id) AS flags
    FROM (SELECT campaign_id FROM raw_impressions UNION SELECT campaign_id FROM raw_campaigns) c
)
SELECT campaign_id, listed, raw_rows, raw_rows - with_user AS without_user, with_user - impressions AS repeats_dropped,
    impressions, coalesce(flags, 0)::BIGINT AS clicks
FROM totals
