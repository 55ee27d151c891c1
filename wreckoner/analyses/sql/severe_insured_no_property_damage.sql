SELECT count(*) AS n_crashes
FROM (
    SELECT DISTINCT crash_id
    FROM crash_units u
    WHERE ends_with(fin_resp_type_id, 'INSURANCE')
      AND veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
      AND veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
      AND NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.crash_id = u.crash_id)
)
