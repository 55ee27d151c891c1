WITH
    records AS MATERIALIZED ({{accepted_extract_records}}),
    crash_persons AS MATERIALIZED ({{extract_persons_load}}),
    crash_units AS (
        SELECT
            crash_id,
            0 AS unit_nbr,
            field['veh_body_styl_id'] AS veh_body_styl_id,
            field['veh_make_id'] AS veh_make_id,
            field['veh_color_id'] AS veh_color_id,
            field['veh_lic_state_id'] AS veh_lic_state_id,
            field['veh_hnr_fl'] AS veh_hnr_fl,
            field['fin_resp_type_id'] AS fin_resp_type_id,
            field['veh_dmag_scl_1_id'] AS veh_dmag_scl_1_id,
            field['veh_dmag_scl_2_id'] AS veh_dmag_scl_2_id,
            CASE WHEN complete THEN 1 END AS other_fields
        FROM records
        WHERE feed = 'units'
    ),
    crash_charges AS (
        SELECT crash_id, field['charge'] AS charge FROM records WHERE feed = 'charges'
    ),
    crash_damages AS (SELECT crash_id FROM records WHERE feed = 'damages')
SELECT * FROM ({{standard_answers}})
