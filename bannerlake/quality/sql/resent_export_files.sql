SELECT file_id, file_name, first(file_id) OVER same AS original_file_id,
    (epoch_us(received_at) - epoch_us(first(received_at) OVER same)) // 1000000 AS delay_seconds, records
FROM export_files
JOIN (SELECT file_id, count(*) AS records FROM export_lines WHERE record_no > 0 GROUP BY ALL) USING (file_id)
WINDOW same AS (PARTITION BY file_name, content ORDER BY received_at, file_id)
QUALIFY original_file_id <> file_id
