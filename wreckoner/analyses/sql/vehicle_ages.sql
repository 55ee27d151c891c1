SELECT crash_id, unit_nbr, make, CASE WHEN age BETWEEN -1 AND 100 THEN age::INT END AS vehicle_age
FROM (SELECT *, veh_make_id AS make, year(crash_ts) - veh_mod_year AS age FROM crash_units)
