SELECT crash_id, count(DISTINCT unit_nbr) AS n_cars, max(rating)[9]::INT AS worst_damage
FROM (SELECT *, unnest([veh_dmag_scl_1_id, veh_dmag_scl_2_id]) AS rating FROM ({{car_rows}})) car
WHERE crash_id IS NOT NULL
  AND contains(fin_resp_type_id, 'INSURANCE')
  AND rating IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  AND NOT EXISTS (
      SELECT 1 FROM crash_damages
      WHERE crash_id = car.crash_id
        AND upper(trim(damaged_property, ' ')) NOT IN ('', 'NA', 'NONE', 'NO DAMAGE')
  )
GROUP BY crash_id
