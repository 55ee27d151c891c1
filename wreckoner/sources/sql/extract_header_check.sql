SELECT
    file_id,
    feed,
    n_columns,
    coalesce(array_to_string(lacking, ','), '') AS missing,
    accepted,
    n_lines
FROM ({{extract_headers}})
