SELECT
    veh_body_styl_id AS body_style,
    prsn_ethnicity_id AS ethnicity,
    count(DISTINCT (crash_id, unit_nbr, prsn_nbr)) AS n_persons,
    n_persons / sum(n_persons) OVER (PARTITION BY body_style) AS share
FROM crash_persons JOIN crash_units USING (crash_id, unit_nbr)
WHERE prsn_nbr IS NOT NULL
  AND veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
  AND prsn_ethnicity_id NOT IN ('NA', 'UNKNOWN')
GROUP BY body_style, ethnicity
QUALIFY n_persons = max(n_persons) OVER (PARTITION BY body_style)
