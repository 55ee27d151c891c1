WITH
    records AS (
        SELECT
            year(crash_ts)::INT AS y, prsn_gndr_id AS g, prsn_ethnicity_id AS e,
            CASE WHEN prsn_age BETWEEN 0 AND 110 THEN prsn_age // 10 * 10 END AS a,
            nullif(regexp_extract(drvr_zip, '^[0-9]{5}'), '') AS z,
            prsn_injry_sev_id AS severity, prsn_alc_rslt_id AS alcohol_result
        FROM ({{current_person_rows}})
    ),
    l0 AS (SELECT *, if(count(*) OVER (PARTITION BY y, g, e, a, z) >= 5, 0, 4) AS r0 FROM records),
    l1 AS (
        SELECT *, least(r0, if(count(*) OVER (PARTITION BY r0, y, g, e, a, z[:3]) >= 5, 1, 4)) AS r1
        FROM l0
    ),
    l2 AS (SELECT *, least(r1, if(count(*) OVER (PARTITION BY r1, y, g, e, a) >= 5, 2, 4)) r2 FROM l1),
    l3 AS (SELECT *, least(r2, if(count(*) OVER (PARTITION BY r2, y, g) >= 5, 3, 4)) AS r FROM l2)
SELECT
    r AS release_level, if(r < 4, y, NULL) AS crash_year, if(r < 4, g, NULL) AS gender,
    if(r < 3, e, NULL) AS ethnicity, if(r < 3, a, NULL) AS age_band,
    CASE r WHEN 0 THEN z WHEN 1 THEN z[:3] END AS zip_area, severity, alcohol_result
FROM l3
