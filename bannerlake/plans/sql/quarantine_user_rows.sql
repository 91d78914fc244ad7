SELECT user_id, segment, tariff, READ_TIME(date_create)::DATE AS date_create, READ_TIME(date_end)::DATE AS date_end,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN TOO_LONG(user_id, 50) OR TOO_LONG(segment, 50) OR TOO_LONG(tariff, 50) THEN 'too_long'
        WHEN count(*) OVER (PARTITION BY user_id) > 1 THEN 'repeated_key'
        ELSE 'ok' END AS verdict
FROM raw_users_next
