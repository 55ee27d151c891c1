SELECT
    c.table_name AS source,
    c.column_name,
    count(cell.source) AS n_rows,
    count(value) AS n_filled,
    count(*) FILTER (value IN ('NA', 'UNKNOWN')) AS n_placeholders,
    count(DISTINCT value) + (n_rows > n_filled)::BIGINT AS n_distinct,
    (max(length(value)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM information_schema.columns c
LEFT JOIN ({{cells_as_text}}) cell
    ON cell.source = c.table_name AND cell.column_name = c.column_name
WHERE starts_with(c.table_name, 'crash_')
GROUP BY c.table_name, c.column_name
