SELECT veh_make_id AS make, count(*) AS n_units
FROM crash_units
WHERE crash_id IN (SELECT crash_id FROM ({{units_in_common_states_and_colors}}))
  AND crash_id IN (SELECT crash_id FROM crash_charges WHERE contains(upper(charge), 'SPEED'))
  AND crash_id IN (SELECT crash_id FROM ({{licensed_person_rows}}))
GROUP BY make
ORDER BY n_units DESC, make NULLS LAST
LIMIT 5
