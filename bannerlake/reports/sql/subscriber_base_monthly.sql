WITH terms AS (
    SELECT tariff, date_trunc('month', date_create)::DATE AS starts, date_trunc('month', date_end)::DATE AS ends
    FROM profiles WHERE date_create IS NOT NULL AND (date_end IS NULL OR date_end >= date_create)
), months AS (
    SELECT tariff, starts AS month_start FROM terms UNION SELECT tariff, ends FROM terms WHERE ends IS NOT NULL
)
SELECT m.tariff, month_start,
    count(*) FILTER (starts < month_start) - count(*) FILTER (ends < month_start) AS active_at_start,
    count(*) FILTER (starts = month_start) AS gained, count(*) FILTER (ends = month_start) AS lost,
    active_at_start + gained - lost AS active_at_end, lost / nullif(active_at_start, 0) AS churn_rate
FROM months m JOIN terms t ON m.tariff IS NOT DISTINCT FROM t.tariff
GROUP BY m.tariff, month_start
