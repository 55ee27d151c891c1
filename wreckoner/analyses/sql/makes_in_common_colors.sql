SELECT veh_make_id AS make, count(*) AS n_rows
FROM crash_units
WHERE veh_color_id IN (
    SELECT veh_color_id
    FROM crash_units
    GROUP BY veh_color_id
    ORDER BY count(*) DESC, veh_color_id NULLS LAST
    LIMIT 10
)
GROUP BY make
