SELECT *
FROM crash_units
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY crash_id, unit_nbr
    ORDER BY
        received_ts DESC, vin DESC NULLS LAST, veh_body_styl_id DESC NULLS LAST,
        veh_make_id DESC NULLS LAST, veh_mod_year DESC NULLS LAST, veh_color_id DESC NULLS LAST,
        veh_lic_state_id DESC NULLS LAST, veh_hnr_fl DESC NULLS LAST,
        fin_resp_type_id DESC NULLS LAST, veh_dmag_scl_1_id DESC NULLS LAST,
        veh_dmag_scl_2_id DESC NULLS LAST, contrib_factr_id DESC NULLS LAST,
        crash_ts DESC NULLS LAST
)
