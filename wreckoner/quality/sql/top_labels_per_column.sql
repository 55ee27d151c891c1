SELECT
    source,
    column_name,
    (row_number() OVER (in_column ORDER BY count(*) DESC, value NULLS LAST))::INT AS position,
    value AS label,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER in_column AS share
FROM ({{cells_as_text}})
WHERE right(column_name, 3) IN ('_id', '_fl') AND column_name <> 'crash_id'
GROUP BY source, column_name, value
WINDOW in_column AS (PARTITION BY source, column_name)
QUALIFY position <= 10
