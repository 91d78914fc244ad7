SELECT *,
    CASE WHEN EXISTS (FROM typed_late_impressions WHERE event_timestamp::DATE IS NOT DISTINCT FROM event_day)
        THEN DATE '2024-06-04' ELSE DATE '2024-06-01' END AS processing_date
FROM (
    SELECT event_timestamp::DATE AS event_day, campaign_id, count(*) AS impressions,
        coalesce(sum(is_clicked), 0)::BIGINT AS clicks
    FROM merged_impressions GROUP BY ALL)
