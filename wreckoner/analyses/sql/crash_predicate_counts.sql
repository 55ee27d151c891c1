WITH
    sizes(source, n_rows) AS (
        SELECT 'crash_units', count(*) FROM crash_units
        UNION ALL SELECT 'crash_persons', count(*) FROM crash_persons
        UNION ALL SELECT 'crash_charges', count(*) FROM crash_charges
    ),
    matched(predicate, source, n_matches) AS (
        SELECT 'is_car', 'crash_units', count(*) FROM ({{car_rows}})
        UNION ALL
        SELECT 'is_two_wheeler', 'crash_units', n_units FROM ({{two_wheeler_count}})
        UNION ALL
        SELECT 'is_hit_and_run', 'crash_units', count(*) FROM crash_units WHERE veh_hnr_fl = 'Y'
        UNION ALL
        SELECT 'is_insured', 'crash_units', count(*) FROM crash_units
        WHERE ends_with(fin_resp_type_id, 'INSURANCE')
        UNION ALL
        SELECT 'is_badly_damaged', 'crash_units', count(*) FROM crash_units
        WHERE veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
          AND veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
        UNION ALL
        SELECT 'is_any_driver', 'crash_persons', count(*) FROM crash_persons
        WHERE prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
        UNION ALL
        SELECT 'is_licensed', 'crash_persons', count(*) FROM ({{licensed_person_rows}})
        UNION ALL
        SELECT 'is_killed', 'crash_persons', count(*) FROM crash_persons
        WHERE prsn_injry_sev_id = 'KILLED'
        UNION ALL
        SELECT 'is_hurt', 'crash_persons', count(*) FROM crash_persons
        WHERE prsn_injry_sev_id NOT IN ('NOT INJURED', 'UNKNOWN')
        UNION ALL
        SELECT 'is_alcohol_positive', 'crash_persons', count(*) FROM crash_persons
        WHERE prsn_alc_rslt_id = 'Positive'
        UNION ALL
        SELECT 'is_speeding', 'crash_charges', count(*) FROM crash_charges
        WHERE contains(upper(charge), 'SPEED')
    )
SELECT predicate, source, n_rows, n_matches FROM matched JOIN sizes USING (source)
