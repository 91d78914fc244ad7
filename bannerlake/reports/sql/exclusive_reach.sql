WITH with_one_campaign AS (SELECT user_id FROM loaded_impressions GROUP BY ALL HAVING count(DISTINCT campaign_id) = 1)
SELECT campaign_id, count(DISTINCT i.user_id) AS reach, count(DISTINCT o.user_id) AS exclusive_users,
    exclusive_users / reach AS exclusive_share
FROM loaded_impressions i LEFT JOIN with_one_campaign o USING (user_id)
WHERE campaign_id IS NOT NULL GROUP BY campaign_id
