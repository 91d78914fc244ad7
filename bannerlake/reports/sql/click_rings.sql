WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM timed_impressions a JOIN timed_impressions b USING (banner_id, event_timestamp)
    WHERE a.is_clicked > 0 AND b.is_clicked > 0 AND a.user_id <> b.user_id
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.user_id, l.other FROM reachable r JOIN links l ON r.other = l.user_id
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL
