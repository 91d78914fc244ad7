WITH counts AS (
    SELECT column_name, value, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM (
        SELECT is_new, unnest(['placement', 'device_type', 'os', 'geo', 'is_clicked']) AS column_name,
            unnest([placement, device_type, os, geo, is_clicked]) AS value
        FROM (SELECT *, false AS is_new FROM raw_impressions UNION ALL SELECT *, true FROM raw_impressions_late))
    GROUP BY ALL
), shifts AS (
    SELECT *, new_rows / nullif(sum(new_rows) OVER whole, 0) - old_rows / nullif(sum(old_rows) OVER whole, 0) AS shift
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, sum(abs(shift)) / 2 AS distance, count(*) FILTER (old_rows = 0) AS unseen_values,
    coalesce(sum(new_rows) FILTER (old_rows = 0), 0)::BIGINT AS unseen_rows,
    first(value ORDER BY new_rows DESC, value) FILTER (old_rows = 0 AND value IS NOT NULL) AS commonest_unseen
FROM shifts GROUP BY ALL
