SELECT
    veh_lic_state_id AS plate_state,
    count(*) AS n_rows,
    (row_number() OVER (ORDER BY n_rows DESC, plate_state NULLS LAST))::INT AS position
FROM crash_units
GROUP BY plate_state
QUALIFY position BETWEEN 3 AND 5
