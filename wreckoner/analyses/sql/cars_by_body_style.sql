SELECT veh_body_styl_id AS body_style, count(*) AS n_rows FROM ({{car_rows}}) GROUP BY body_style
