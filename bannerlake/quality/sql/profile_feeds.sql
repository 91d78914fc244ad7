WITH cells AS (
    SELECT 'raw_impressions' AS feed, *
    FROM raw_impressions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_installs', * FROM raw_installs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_actions', * FROM raw_actions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_banners', * FROM raw_banners UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_campaigns', * FROM raw_campaigns UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_users', * FROM raw_users UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), all_columns AS (
    SELECT table_name AS feed, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_impressions', 'raw_installs', 'raw_actions', 'raw_banners', 'raw_campaigns', 'raw_users')
)
SELECT feed, column_name, count(uses) AS row_count, count(uses) - count(cell) AS null_count,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count, count(DISTINCT cell) AS distinct_count,
    min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
    first(cell ORDER BY uses DESC, cell) AS top_value, coalesce(max(uses), 0) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY feed, column_name, cell) AS uses FROM cells)
RIGHT JOIN all_columns USING (feed, column_name)
GROUP BY ALL
