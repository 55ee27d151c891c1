WITH rates AS (
    SELECT
        veh_make_id AS make,
        prsn_airbag_id AS airbag,
        count(DISTINCT (crash_id, unit_nbr)) AS n,
        count(DISTINCT (crash_id, unit_nbr)) FILTER (prsn_injry_sev_id = 'KILLED') AS n_killed,
        n_killed / n AS p,
        1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM crash_persons JOIN crash_units USING (crash_id, unit_nbr)
    WHERE prsn_type_id = 'DRIVER'
    GROUP BY make, airbag
)
SELECT
    make,
    airbag,
    n AS n_drivers,
    n_killed,
    p AS death_rate,
    if(n_killed = 0, 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS rate_low,
    (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS rate_high
FROM rates
