WITH
    cars AS (SELECT * FROM ({{car_rows}}) WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL),
    states AS (
        SELECT veh_lic_state_id
        FROM cars JOIN crash_charges USING (crash_id, unit_nbr)
        WHERE veh_lic_state_id IS NOT NULL
        GROUP BY veh_lic_state_id
        ORDER BY count(DISTINCT (crash_id, unit_nbr)) DESC, veh_lic_state_id
        LIMIT 25
    ),
    colors AS (
        SELECT veh_color_id
        FROM cars
        WHERE veh_color_id IS NOT NULL
        GROUP BY veh_color_id
        ORDER BY count(DISTINCT (crash_id, unit_nbr)) DESC, veh_color_id
        LIMIT 10
    )
SELECT veh_make_id AS make, count(DISTINCT (crash_id, unit_nbr)) AS n_cars
FROM cars
JOIN states USING (veh_lic_state_id)
JOIN colors USING (veh_color_id)
JOIN crash_charges USING (crash_id, unit_nbr)
JOIN ({{licensed_person_rows}}) USING (crash_id, unit_nbr)
WHERE make IS NOT NULL AND prsn_type_id = 'DRIVER' AND contains(upper(charge), 'SPEED')
GROUP BY make
ORDER BY n_cars DESC, make
LIMIT 5
