SELECT
    file_id,
    line_no,
    crash_id,
    field['prsn_type_id'] AS prsn_type_id,
    field['prsn_gndr_id'] AS prsn_gndr_id,
    field['prsn_injry_sev_id'] AS prsn_injry_sev_id,
    CASE WHEN regexp_full_match(field['death_cnt'], '-?[0-9]+')
        THEN try_cast(field['death_cnt'] AS INT) END AS death_cnt,
    field['prsn_airbag_id'] AS prsn_airbag_id,
    field['prsn_ethnicity_id'] AS prsn_ethnicity_id,
    field['prsn_alc_rslt_id'] AS prsn_alc_rslt_id,
    field['drvr_lic_type_id'] AS drvr_lic_type_id,
    field['drvr_lic_cls_id'] AS drvr_lic_cls_id,
    field['drvr_lic_state_id'] AS drvr_lic_state_id,
    field['drvr_zip'] AS drvr_zip
FROM ({{accepted_extract_records}})
WHERE feed = 'persons'
