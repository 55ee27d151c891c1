SELECT
    *,
    {{fields_of_line_text}} AS fields,
    CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN line_text = header THEN 'repeated_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) <> n_columns THEN 'field_count'
    END AS reason
FROM extract_lines JOIN ({{extract_headers}}) USING (file_id, feed)
WHERE line_no > header_line_no
