WITH targets(save_mode, target_existed, failed, holds) AS (VALUES
    ('overwrite', true, false, ['new']), ('overwrite', false, false, ['new']),
    ('append', true, false, ['old', 'new']), ('append', false, false, ['new']),
    ('ignore', true, false, ['old']), ('ignore', false, false, ['new']),
    ('error', true, true, ['old']), ('error', false, false, ['new'])
), written AS (
    SELECT 'old' AS export, user_id FROM loaded_users UNION ALL SELECT 'new', user_id FROM next_users
)
SELECT save_mode, target_existed, failed, count(user_id) AS stored_rows, count(DISTINCT user_id) AS distinct_users
FROM targets LEFT JOIN written ON list_contains(holds, export) GROUP BY ALL
