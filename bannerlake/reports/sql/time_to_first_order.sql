WITH new_users AS (
    SELECT * FROM loaded_installs WHERE install_timestamp < DATE '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY install_timestamp, source) = 1
), waits AS (
    SELECT source, order_day IS NOT NULL AS has_ordered,
        (coalesce(order_day, DATE '2024-05-31') - install_timestamp::DATE)::INT AS day_no
    FROM (
        SELECT *, (
            SELECT min(session_start)::DATE FROM labelled_actions a
            WHERE a.user_id = u.user_id AND list_contains(label_list, 'первый заказ')
                AND session_start >= install_timestamp AND session_start < DATE '2024-06-01') AS order_day
        FROM new_users u)
), order_days AS (
    SELECT source, day_no,
        (SELECT count(*) FROM waits w WHERE w.source IS NOT DISTINCT FROM o.source AND w.day_no >= o.day_no) AS waiting,
        ordered
    FROM (SELECT source, day_no, count(*) AS ordered FROM waits WHERE has_ordered GROUP BY ALL) o
)
SELECT *, 1 - product(1 - ordered / waiting) OVER (PARTITION BY source ORDER BY day_no) AS ordered_share FROM order_days
