SELECT left(drvr_zip, 5) AS zip, count(DISTINCT crash_id) AS n_crashes
FROM ({{car_rows}}) JOIN crash_persons USING (crash_id, unit_nbr)
WHERE contains(contrib_factr_id, 'ALCOHOL')
  AND prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  AND regexp_full_match(zip, '[0-9]{5}')
GROUP BY zip
ORDER BY n_crashes DESC, zip
LIMIT 5
