SELECT prsn_injry_sev_id AS severity, prsn_airbag_id AS airbag, count(*) AS n_rows
FROM crash_persons
GROUP BY severity, airbag
