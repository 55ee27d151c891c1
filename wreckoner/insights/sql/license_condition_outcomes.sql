SELECT
    kind,
    label,
    count(*) AS n_drivers,
    count(drank.crash_id) AS n_alcohol,
    count(sped.crash_id) AS n_speeding,
    count(fled.crash_id) AS n_hit_and_run
FROM ({{license_condition_rows}})
LEFT JOIN (
    SELECT DISTINCT crash_id, unit_nbr FROM crash_persons WHERE prsn_alc_rslt_id = 'Positive'
) drank USING (crash_id, unit_nbr)
LEFT JOIN (
    SELECT DISTINCT crash_id, unit_nbr FROM crash_charges WHERE contains(upper(charge), 'SPEED')
) sped USING (crash_id, unit_nbr)
LEFT JOIN (
    SELECT DISTINCT crash_id, unit_nbr FROM crash_units WHERE veh_hnr_fl = 'Y'
) fled USING (crash_id, unit_nbr)
GROUP BY kind, label
