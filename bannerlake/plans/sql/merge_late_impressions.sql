SELECT *, DATE '2024-06-01' AS processing_date FROM (FROM merged_impressions INTERSECT FROM loaded_impressions)
UNION ALL SELECT *, DATE '2024-06-04' FROM (FROM merged_impressions EXCEPT FROM loaded_impressions)
