SELECT *, DATE '2024-06-01' AS valid_from, DATE '2024-06-04' AS valid_to, false AS is_current
FROM (FROM profiles EXCEPT FROM next_profiles)
UNION ALL SELECT *, DATE '2024-06-01', NULL, true FROM (FROM profiles INTERSECT FROM next_profiles)
UNION ALL SELECT *, DATE '2024-06-04', NULL, true FROM (FROM next_profiles EXCEPT FROM profiles)
