SELECT crash_id, unit_nbr, prsn_nbr, prsn_rest_id AS restraint
FROM crash_persons
WHERE prsn_type_id = 'DRIVER' AND prsn_injry_sev_id = 'KILLED' AND prsn_airbag_id = 'NOT DEPLOYED'
