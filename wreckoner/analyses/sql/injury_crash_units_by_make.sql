SELECT veh_make_id AS make, count(*) AS n_units
FROM (SELECT * FROM crash_units WHERE COLUMNS(*) IS NOT NULL)
WHERE crash_id IN (
    SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id NOT IN ('NOT INJURED', 'UNKNOWN')
)
GROUP BY make
