WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS reach
    FROM (SELECT DISTINCT campaign_id, user_id FROM loaded_impressions WHERE campaign_id IS NOT NULL)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users,
    a.reach AS reach_a, b.reach AS reach_b, count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY campaign_a, campaign_b, reach_a, reach_b
