SELECT veh_make_id AS make, count(DISTINCT (crash_id, unit_nbr)) AS n_cars
FROM ({{car_rows}}) JOIN crash_persons USING (crash_id, unit_nbr)
WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
GROUP BY make
ORDER BY n_cars DESC, make NULLS LAST
LIMIT 5
