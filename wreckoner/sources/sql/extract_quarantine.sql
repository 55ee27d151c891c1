SELECT file_id, line_no, feed, line_text, reason
FROM ({{judged_extract_lines}})
WHERE reason IS NOT NULL
