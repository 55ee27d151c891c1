WITH named AS (
    SELECT
        file_id,
        feed,
        min(line_no) AS header_line_no,
        arg_min(line_text, line_no) AS header,
        count(*) - 1 AS n_lines
    FROM extract_lines
    GROUP BY file_id, feed
)
SELECT
    *,
    [
        lower(trim(replace(replace(name, chr(65279), ''), '"', ''), ' '))
        FOR name IN string_split(header, ',')
    ] AS names,
    len(names)::INT AS n_columns,
    ['crash_id'] || CASE feed
        WHEN 'persons' THEN [
            'prsn_type_id', 'prsn_gndr_id', 'prsn_injry_sev_id', 'death_cnt', 'prsn_airbag_id',
            'prsn_ethnicity_id', 'prsn_alc_rslt_id', 'drvr_lic_type_id', 'drvr_lic_cls_id',
            'drvr_lic_state_id', 'drvr_zip'
        ]
        WHEN 'units' THEN [
            'veh_body_styl_id', 'veh_make_id', 'veh_color_id', 'veh_lic_state_id', 'veh_hnr_fl',
            'fin_resp_type_id', 'veh_dmag_scl_1_id', 'veh_dmag_scl_2_id'
        ]
        WHEN 'charges' THEN ['charge']
        ELSE []
    END AS required,
    list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS lacking,
    len(lacking) = 0 AND list_unique(names) = n_columns AS accepted
FROM named
