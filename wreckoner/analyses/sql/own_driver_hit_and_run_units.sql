SELECT crash_id, unit_nbr, min(veh_make_id) AS make, count(DISTINCT charge) AS n_charges
FROM crash_units
JOIN ({{licensed_person_rows}}) USING (crash_id, unit_nbr)
LEFT JOIN crash_charges USING (crash_id, unit_nbr)
WHERE veh_hnr_fl = 'Y' AND prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
GROUP BY crash_id, unit_nbr
