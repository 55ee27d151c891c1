SELECT veh_make_id AS make, count(veh_color_id) AS n_colored FROM crash_units GROUP BY make
