SELECT veh_make_id AS make, count(*) AS n_rows
FROM (SELECT * FROM crash_units WHERE COLUMNS(*) IS NOT NULL)
GROUP BY make
