WITH units AS (
    SELECT crash_id, unit_nbr, min(veh_body_styl_id) AS style
    FROM crash_units
    WHERE veh_body_styl_id IS NOT NULL
    GROUP BY crash_id, unit_nbr
)
SELECT
    least(a.style, b.style) AS style_a,
    greatest(a.style, b.style) AS style_b,
    count(*) AS n_pairs,
    count(DISTINCT a.crash_id) AS n_crashes
FROM units a JOIN units b ON a.crash_id = b.crash_id AND a.unit_nbr < b.unit_nbr
GROUP BY ALL
