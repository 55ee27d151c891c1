SELECT
    veh_make_id AS make,
    count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS n_casualties,
    count(DISTINCT (crash_id, unit_nbr, prsn_nbr))
        FILTER (prsn_injry_sev_id = 'KILLED') AS n_killed,
    (row_number() OVER (ORDER BY n_casualties DESC, make))::INT AS position
FROM crash_persons JOIN crash_units USING (crash_id, unit_nbr)
WHERE prsn_nbr IS NOT NULL
  AND prsn_injry_sev_id IN ('MINOR INJURY', 'MODERATE INJURY', 'SERIOUS INJURY', 'KILLED')
  AND veh_make_id NOT IN ('NA', 'UNKNOWN')
GROUP BY make
