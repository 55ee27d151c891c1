WITH tidy AS (
    SELECT
        crash_id,
        unit_nbr,
        nullif(nullif(nullif(
            upper(regexp_replace(trim(COLUMNS('^(veh|fin)_.*_(id|fl)$'), ' '), ' +', ' ', 'g')),
        ''), 'NA'), 'UNKNOWN')
    FROM crash_units
)
SELECT
    crash_id,
    unit_nbr,
    veh_body_styl_id AS body_style,
    veh_make_id AS make,
    veh_color_id AS color,
    veh_lic_state_id AS plate_state,
    fin_resp_type_id AS cover,
    CASE veh_hnr_fl WHEN 'Y' THEN true WHEN 'N' THEN false END AS hit_and_run,
    CASE
        WHEN veh_dmag_scl_1_id = 'NO DAMAGE' THEN 0
        WHEN regexp_matches(veh_dmag_scl_1_id || ' ', '^DAMAGED [1-7] ')
            THEN veh_dmag_scl_1_id[9]::INT
    END AS damage_1,
    CASE
        WHEN veh_dmag_scl_2_id = 'NO DAMAGE' THEN 0
        WHEN regexp_matches(veh_dmag_scl_2_id || ' ', '^DAMAGED [1-7] ')
            THEN veh_dmag_scl_2_id[9]::INT
    END AS damage_2
FROM tidy
