SELECT a.table_name, count(is_bad) AS stored_rows, count(DISTINCT id) AS distinct_ids
FROM refresh_audit a LEFT JOIN prepared_rows p ON a.table_name = p.table_name AND status = 'loaded'
GROUP BY ALL
