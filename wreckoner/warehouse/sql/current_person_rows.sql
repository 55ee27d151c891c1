SELECT *
FROM crash_persons
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY crash_id, unit_nbr, prsn_nbr
    ORDER BY
        received_ts DESC, prsn_type_id DESC, prsn_gndr_id DESC, prsn_age DESC,
        prsn_ethnicity_id DESC, prsn_injry_sev_id DESC, death_cnt DESC,
        prsn_airbag_id DESC, prsn_rest_id DESC, prsn_alc_rslt_id DESC,
        prsn_bac_test_rslt DESC, drvr_lic_type_id DESC, drvr_lic_cls_id DESC,
        drvr_lic_state_id DESC, drvr_zip DESC, crash_ts DESC
)
UNION ALL
SELECT * EXCLUDE (received_ts), max(received_ts)
FROM crash_persons
WHERE crash_id IS NULL OR unit_nbr IS NULL OR prsn_nbr IS NULL
GROUP BY ALL
