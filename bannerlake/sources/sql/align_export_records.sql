SELECT * FROM exported_impressions
