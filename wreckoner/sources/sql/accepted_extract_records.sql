SELECT
    *,
    CASE WHEN regexp_full_match(field['crash_id'], '-?[0-9]+')
        THEN try_cast(field['crash_id'] AS BIGINT) END AS crash_id
FROM (
    SELECT
        file_id,
        feed,
        line_no,
        map(names, [nullif(value, '') FOR value IN fields]) AS field,
        NOT list_contains(fields, '') AS complete
    FROM ({{judged_extract_lines}})
    WHERE reason IS NULL
)
