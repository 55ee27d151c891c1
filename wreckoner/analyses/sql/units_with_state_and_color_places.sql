WITH
    states AS (
        SELECT
            veh_lic_state_id,
            row_number() OVER (ORDER BY count(crash_id) DESC, veh_lic_state_id) AS place
        FROM ({{car_rows}})
        WHERE veh_lic_state_id IS NOT NULL
        GROUP BY veh_lic_state_id
    ),
    colors AS (
        SELECT
            veh_color_id,
            row_number() OVER (ORDER BY count(crash_id) DESC, veh_color_id NULLS LAST) AS place
        FROM ({{car_rows}})
        GROUP BY veh_color_id
    )
SELECT
    crash_id,
    unit_nbr,
    veh_lic_state_id AS plate_state,
    veh_color_id AS color,
    states.place::INT AS state_position,
    colors.place::INT AS color_position
FROM crash_units JOIN states USING (veh_lic_state_id) JOIN colors USING (veh_color_id)
