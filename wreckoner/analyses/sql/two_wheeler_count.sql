SELECT count(*) AS n_units FROM crash_units WHERE contains(veh_body_styl_id, 'MOTORCYCLE')
