SELECT prsn_injry_sev_id AS severity, count(*) AS n_rows
FROM crash_persons
WHERE severity <> 'NOT INJURED' AND severity <> 'UNKNOWN'
GROUP BY severity
