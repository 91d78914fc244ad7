WITH shown AS (
    SELECT user_id, count(*) AS impressions, count(*) FILTER (is_clicked > 0) AS clicked,
        max(event_timestamp) AS last_shown,
        first(placement ORDER BY uses DESC, placement) AS top_placement
    FROM (SELECT *, count(placement) OVER (PARTITION BY user_id, placement) AS uses FROM loaded_impressions)
    GROUP BY ALL
), installed AS (
    SELECT user_id, count(*) AS installs, min(install_timestamp) AS first_install,
        max(install_timestamp) AS last_install
    FROM loaded_installs GROUP BY ALL
), acted AS (
    SELECT user_id, count(*) AS sessions, max(session_start) AS last_session FROM loaded_actions GROUP BY ALL
)
SELECT user_id, profiles.user_id IS NOT NULL AS has_profile, segment, tariff,
    coalesce(impressions, 0) AS impressions, coalesce(clicked, 0) AS clicked,
    coalesce(installs, 0) AS installs, coalesce(sessions, 0) AS sessions,
    top_placement, first_install, greatest(last_shown, last_install, last_session) AS last_seen
FROM profiles FULL JOIN shown USING (user_id) FULL JOIN installed USING (user_id) FULL JOIN acted USING (user_id)
