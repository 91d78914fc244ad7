SELECT campaign_id, impressions, clicks, calculated_cpm, calculated_cpc FROM measured_campaigns
WHERE campaign_id IS NOT NULL
