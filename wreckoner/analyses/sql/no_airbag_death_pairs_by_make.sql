SELECT veh_make_id AS make, count(*) AS n_pairs
FROM ({{car_rows}}) JOIN crash_persons USING (crash_id)
WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
GROUP BY make
