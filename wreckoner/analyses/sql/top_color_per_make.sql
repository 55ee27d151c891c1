SELECT veh_make_id AS make, veh_color_id AS color, count(*) AS n_rows
FROM crash_units
GROUP BY make, color
QUALIFY n_rows = max(n_rows) OVER (PARTITION BY make)
