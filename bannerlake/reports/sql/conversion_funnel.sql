WITH entries AS (
    SELECT user_id, min(event_timestamp) AS saw_at FROM timed_impressions GROUP BY ALL
), clicks AS (
    SELECT user_id, min(event_timestamp) AS clicked_at FROM entries JOIN timed_impressions USING (user_id)
    WHERE is_clicked > 0 AND event_timestamp >= saw_at GROUP BY ALL
), installs AS (
    SELECT user_id, min(install_timestamp) AS installed_at FROM clicks JOIN loaded_installs USING (user_id)
    WHERE install_timestamp >= clicked_at GROUP BY ALL
), sign_ups AS (
    SELECT user_id, min(session_start) AS signed_up_at FROM installs JOIN labelled_actions USING (user_id)
    WHERE session_start >= installed_at AND list_contains(label_list, 'регистрация') GROUP BY ALL
), first_orders AS (
    SELECT user_id, min(session_start) AS ordered_at FROM sign_ups JOIN labelled_actions USING (user_id)
    WHERE session_start >= signed_up_at AND list_contains(label_list, 'первый заказ') GROUP BY ALL
)
SELECT segment, count(*) AS saw, count(clicked_at) AS clicked, count(installed_at) AS installed,
    count(signed_up_at) AS signed_up, count(ordered_at) AS ordered
FROM entries LEFT JOIN clicks USING (user_id) LEFT JOIN installs USING (user_id) LEFT JOIN sign_ups USING (user_id)
LEFT JOIN first_orders USING (user_id) LEFT JOIN profiles USING (user_id)
GROUP BY ALL
