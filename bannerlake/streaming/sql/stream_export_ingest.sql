SELECT file_id, table_name, accepted,
    (SELECT count(*) FROM export_lines l WHERE l.file_id = v.file_id AND record_no > 0) AS records,
    (SELECT count(*) FROM accepted_records r
        WHERE r.file_id = v.file_id
            AND (r.table_name IN ('cd_banner', 'cd_campaign') OR record['user_id'] IS NOT NULL)) AS records_kept
FROM export_verdicts v
