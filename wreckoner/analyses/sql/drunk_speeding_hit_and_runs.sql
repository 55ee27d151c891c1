SELECT crash_id FROM crash_persons WHERE prsn_alc_rslt_id = 'Positive' AND crash_id IS NOT NULL
INTERSECT
SELECT crash_id FROM crash_units WHERE veh_hnr_fl = 'Y'
INTERSECT
SELECT crash_id FROM crash_charges WHERE contains(upper(charge), 'SPEED')
