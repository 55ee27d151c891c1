SELECT contrib_factr_id AS factor, count(*) AS n_rows
FROM crash_units
GROUP BY factor
ORDER BY n_rows DESC, factor NULLS LAST
LIMIT 1
