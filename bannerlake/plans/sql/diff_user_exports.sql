SELECT user_id, 'added' AS change_type, NULL::VARCHAR AS changed_columns FROM next_profiles
ANTI JOIN profiles USING (user_id)
UNION ALL SELECT user_id, 'removed', NULL FROM profiles ANTI JOIN next_profiles USING (user_id)
UNION ALL SELECT user_id, 'changed', concat_ws(',',
    CASE WHEN o.segment IS DISTINCT FROM n.segment THEN 'segment' END,
    CASE WHEN o.tariff IS DISTINCT FROM n.tariff THEN 'tariff' END,
    CASE WHEN o.date_create IS DISTINCT FROM n.date_create THEN 'date_create' END,
    CASE WHEN o.date_end IS DISTINCT FROM n.date_end THEN 'date_end' END) AS differing
FROM profiles o JOIN next_profiles n USING (user_id) WHERE differing <> ''
