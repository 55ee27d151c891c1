SELECT count(*) AS n_colors FROM (SELECT DISTINCT veh_color_id FROM crash_units)
