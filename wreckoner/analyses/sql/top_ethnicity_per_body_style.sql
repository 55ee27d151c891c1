SELECT
    veh_body_styl_id AS body_style,
    prsn_ethnicity_id AS ethnicity,
    count(prsn_ethnicity_id) AS n_pairs
FROM crash_persons JOIN crash_units USING (crash_id)
GROUP BY body_style, ethnicity
QUALIFY n_pairs = max(n_pairs) OVER (PARTITION BY body_style)
