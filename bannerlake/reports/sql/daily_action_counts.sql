SELECT session_start::DATE AS event_day, label, count(*) AS occurrences, count(DISTINCT row_no) AS sessions,
    count(DISTINCT user_id) AS distinct_users
FROM (SELECT *, unnest(label_list) AS label FROM (SELECT *, row_number() OVER () AS row_no FROM labelled_actions))
GROUP BY ALL
