SELECT veh_body_styl_id AS body_style, count(*) AS n_pairs
FROM crash_units JOIN crash_persons USING (crash_id)
GROUP BY body_style
