SELECT
    file_id,
    line_no,
    len(fields)::INT AS n_fields,
    nullif(fields[1], '') AS c0,
    nullif(fields[2], '') AS c1,
    nullif(fields[3], '') AS c2,
    nullif(fields[4], '') AS c3,
    nullif(fields[5], '') AS c4,
    nullif(fields[6], '') AS c5
FROM (
    SELECT *, {{fields_of_line_text}} AS fields
    FROM (
        SELECT * REPLACE (regexp_replace(line_text, '^' || chr(65279), '') AS line_text)
        FROM extract_lines
    )
    WHERE feed = 'charges' AND trim(line_text, ' ') <> ''
)
