WITH RECURSIVE daily AS (
    SELECT table_name, event_time::DATE AS event_day, count(*) AS records, count(DISTINCT hour(event_time)) AS hours
    FROM (
        SELECT 'fct_banners' AS table_name, event_timestamp AS event_time FROM typed_impressions
        UNION ALL SELECT 'installs', install_timestamp FROM loaded_installs
        UNION ALL SELECT 'fct_actions', session_start FROM loaded_actions)
    WHERE event_time < '2024-06-01' GROUP BY ALL
), beginnings AS (
    SELECT table_name, min(event_day) AS first_day FROM daily d
    WHERE 7 = (SELECT count(*) FROM daily n WHERE n.table_name = d.table_name AND n.event_day - d.event_day BETWEEN 0 AND 6)
    GROUP BY ALL
), calendar AS MATERIALIZED (
    SELECT table_name, event_day, coalesce(records, 0) AS records, 24 - coalesce(hours, 0) AS silent_hours
    FROM (SELECT table_name, first_day + unnest(range(DATE '2024-06-01' - first_day))::INT AS event_day FROM beginnings)
    LEFT JOIN daily USING (table_name, event_day)
), baselines(table_name, event_day, normal) AS (
    SELECT table_name, first_day, []::BIGINT[] FROM beginnings
    UNION ALL SELECT table_name, event_day + 1,
        CASE WHEN len(normal) = 7 AND list_sum(normal) >= 70 AND 14 * records < list_sum(normal) THEN normal
            ELSE list_prepend(records, normal)[:7] END
    FROM baselines JOIN calendar USING (table_name, event_day)
)
SELECT calendar.*, CASE WHEN len(normal) = 7 THEN list_sum(normal) / 7 END AS usual_records,
    coalesce(usual_records >= 10 AND records < usual_records / 2, false) AS is_short
FROM calendar JOIN baselines USING (table_name, event_day)
