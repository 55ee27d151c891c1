WITH
    columns AS (
        SELECT file_id, feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
        FROM ({{extract_headers}})
        WHERE accepted
    ),
    cells AS (
        SELECT
            columns.*,
            fields[place] AS raw,
            nullif(raw, '') AS value,
            regexp_full_match(value, '-?[0-9]+') AS whole
        FROM columns
        LEFT JOIN (SELECT * FROM ({{judged_extract_lines}}) WHERE reason IS NULL)
            USING (file_id, feed)
    )
SELECT
    file_id,
    feed,
    place::INT AS position,
    column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS INT)) FILTER (whole) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN count(*) FILTER (strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = value)
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS n_values,
    count(raw) - count(value) AS n_nulls
FROM cells
GROUP BY file_id, feed, place, column_name
