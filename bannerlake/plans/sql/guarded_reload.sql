WITH offers AS (
    SELECT *, DATE '2024-06-01' AS processing_date FROM loaded_users
    UNION ALL SELECT *, DATE '2024-06-04' FROM next_users
), refused AS (
    SELECT processing_date FROM offers GROUP BY processing_date, user_id
    HAVING count(*) > 1 OR bool_or(TOO_LONG(user_id, 50) OR TOO_LONG(segment, 50) OR TOO_LONG(tariff, 50))
), accepted(run_date) AS (
    VALUES (DATE '2024-06-01'), (DATE '2024-06-04') EXCEPT FROM refused
)
SELECT * FROM offers WHERE processing_date = (SELECT max(run_date) FROM accepted)
