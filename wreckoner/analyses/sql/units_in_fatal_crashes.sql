SELECT veh_body_styl_id AS body_style, count(*) AS n_units
FROM crash_units
WHERE crash_id IN (SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED')
GROUP BY body_style
