WITH members AS (
    SELECT *, date_trunc('week', install_timestamp)::DATE AS cohort_week FROM loaded_installs
    WHERE install_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_timestamp, source) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, source) AS cohort_users FROM members
), weeks AS (
    SELECT cohort_week, source, ((session_start::DATE - install_timestamp::DATE) // 7)::INT AS week_no, cohort_users,
        user_id
    FROM sized JOIN loaded_actions USING (user_id) WHERE session_start >= install_timestamp
    UNION ALL SELECT cohort_week, source, 0, cohort_users, NULL FROM sized
)
SELECT cohort_week, source, week_no, cohort_users, count(DISTINCT user_id) AS active_users,
    active_users / cohort_users AS retention
FROM weeks GROUP BY cohort_week, source, week_no, cohort_users
