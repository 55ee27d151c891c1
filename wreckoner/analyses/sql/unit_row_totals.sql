SELECT count(*) AS n_rows, count(crash_id) AS n_identified, count(veh_color_id) AS n_colored
FROM crash_units
