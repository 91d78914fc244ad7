WITH written AS (FROM next_profiles EXCEPT FROM profiles)
SELECT *, DATE '2024-06-04' AS processing_date FROM written
UNION ALL SELECT *, DATE '2024-06-01' FROM profiles ANTI JOIN written USING (user_id)
