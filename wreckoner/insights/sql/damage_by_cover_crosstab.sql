WITH units AS (
    SELECT
        fin_resp_type_id AS cover,
        list(veh_dmag_scl_1_id) || list(veh_dmag_scl_2_id) AS ratings,
        CASE
            WHEN ratings && ['DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'] THEN 'severe'
            WHEN ratings && ['DAMAGED 3', 'DAMAGED 4'] THEN 'moderate'
            WHEN ratings && ['DAMAGED 1 LOWEST', 'DAMAGED 2'] THEN 'light'
            WHEN ratings && ['NO DAMAGE'] THEN 'undamaged'
            ELSE 'unrated'
        END AS class
    FROM crash_units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY cover, crash_id, unit_nbr
)
SELECT
    cover,
    count(*) AS n_units,
    count(*) FILTER (class = 'severe') AS n_severe,
    count(*) FILTER (class = 'moderate') AS n_moderate,
    count(*) FILTER (class = 'light') AS n_light,
    count(*) FILTER (class = 'undamaged') AS n_undamaged,
    count(*) FILTER (class = 'unrated') AS n_unrated
FROM units
GROUP BY cover
