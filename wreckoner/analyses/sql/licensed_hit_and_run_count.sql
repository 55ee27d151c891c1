SELECT count(*) AS n_units
FROM crash_units
WHERE veh_hnr_fl = 'Y'
  AND crash_id IN (
      SELECT crash_id
      FROM ({{licensed_person_rows}})
      WHERE prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  )
