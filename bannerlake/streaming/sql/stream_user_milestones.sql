SELECT * FROM (
    SELECT user_id, min(event_timestamp) AS first_impression,
        min(event_timestamp) FILTER (is_clicked > 0) AS first_click
    FROM timed_impressions GROUP BY ALL
) FULL JOIN (
    SELECT user_id, min(install_timestamp) AS first_install FROM distinct_installs GROUP BY ALL
) USING (user_id) FULL JOIN (
    SELECT user_id, min(session_start) FILTER (list_contains(label_list, 'регистрация')) AS first_sign_up,
        min(session_start) FILTER (list_contains(label_list, 'первый заказ')) AS first_order
    FROM labelled_actions WHERE session_start IS NOT NULL GROUP BY ALL
) USING (user_id)
