-- CSV exports taken apart into records, values and headers, and the verdict on each file.
feed_files(file_name, table_name, required, optional) AS (VALUES
    ('Fct_banners_show.csv', 'fct_banners',
        ['banner_id', 'campaign_id', 'user_id', 'event_timestamp', 'is_clicked'],
        ['placement', 'device_type', 'os', 'geo']),
    ('Installs.csv', 'installs', ['user_id', 'install_timestamp'], ['source']),
    ('Fct_actions.csv', 'fct_actions', ['user_id', 'session_start'], ['actions']),
    ('CD_banner.csv', 'cd_banner', ['banner_id'], ['creative_type', 'message', 'size', 'target_audience_segment']),
    ('CD_campaign.csv', 'cd_campaign', ['campaign_id', 'daily_budget', 'start_date', 'end_date'], []),
    ('CD_user.csv', 'cd_user', ['user_id', 'date_create', 'date_end'], ['segment', 'tariff'])
),
export_names(column_name, export_name) AS (VALUES
    ('event_timestamp', 'timestamp'),
    ('placement', 'placement_сайт_приложение_соцсеть'),
    ('is_clicked', 'is_clicked_0_1'),
    ('source', 'source_баннер_органика_другое'),
    ('actions', 'actions_регистрация_первый_заказ_и_т_д'),
    ('creative_type', 'creative_type_статика_видео_анимация'),
    ('message', 'message_сообщение_на_баннере')
),
feed_columns AS (
    SELECT * FROM (SELECT file_name, unnest(required || optional) AS column_name FROM feed_files)
    LEFT JOIN export_names USING (column_name)
),
export_lines AS (
    SELECT file_id, file_name, record_no,
        list_transform(
            regexp_extract_all(';' || line, ';((?:[^";]|"[^"]*")*)', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
    FROM (
        SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (
            SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+') AS lines
            FROM export_files))
),
export_headers AS (
    SELECT file_id, field_no, raw_name, clean_name, column_name
    FROM (
        SELECT *, coalesce(nullif(trim(regexp_replace(raw_name, '[^\pL\pN]+', '_', 'g'), '_'), ''),
            raw_name) AS clean_name
        FROM (
            SELECT file_id, file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
            FROM export_lines WHERE record_no = 0)) h
    LEFT JOIN feed_columns c ON h.file_name = c.file_name AND lower(clean_name) IN (column_name, export_name)
),
export_values AS (
    SELECT file_id, record_no, field_no, column_name, fields[field_no] AS field_value
    FROM export_lines JOIN export_headers USING (file_id) WHERE record_no > 0
),
export_verdicts AS (
    SELECT *, coalesce(unknown_headers + repeated_columns + missing_required = 0, false) AS accepted
    FROM (
        SELECT file_id, table_name,
            CASE WHEN table_name IS NOT NULL THEN coalesce(len(named) - list_count(named),
                0) END::INT AS unknown_headers,
            CASE WHEN table_name IS NOT NULL THEN
                len(list_filter(required || optional, lambda c: len(list_filter(named, lambda n: n = c)) > 1))
            END::INT AS repeated_columns,
            len(list_filter(required, lambda c: NOT coalesce(list_contains(named, c), false)))::INT AS missing_required,
            len(list_filter(optional, lambda c: NOT coalesce(list_contains(named, c), false)))::INT AS missing_optional
        FROM export_files
        LEFT JOIN feed_files USING (file_name)
        LEFT JOIN (SELECT file_id, list(column_name) AS named FROM export_headers GROUP BY ALL) USING (file_id))
),
accepted_records AS (
    SELECT file_id, table_name, record_no, map_from_entries(list((column_name, field_value))) AS record
    FROM export_values JOIN export_verdicts USING (file_id) WHERE accepted GROUP BY ALL
),
exported_impressions AS (
    SELECT file_id, record['banner_id'] AS banner_id, record['campaign_id'] AS campaign_id,
        record['user_id'] AS user_id,
        record['event_timestamp'] AS event_timestamp, record['placement'] AS placement,
        record['device_type'] AS device_type,
        record['os'] AS os, record['geo'] AS geo, record['is_clicked'] AS is_clicked
    FROM accepted_records WHERE table_name = 'fct_banners'
)
