SELECT crash_id, count(*) AS n_rows
FROM crash_units
GROUP BY crash_id
ORDER BY n_rows DESC, crash_id NULLS LAST
LIMIT 5
