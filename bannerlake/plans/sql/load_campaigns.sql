SELECT * REPLACE (CENTS(daily_budget) AS daily_budget), DATE '2024-06-01' AS processing_date FROM measured_campaigns
