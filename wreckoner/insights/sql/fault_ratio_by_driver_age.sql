WITH
    units AS (
        SELECT
            crash_id,
            unit_nbr,
            count(*) FILTER (contrib_factr_id NOT IN ('NONE', 'NA', 'UNKNOWN')) > 0 AS at_fault
        FROM crash_units
        WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
        GROUP BY crash_id, unit_nbr
        WINDOW crash AS (PARTITION BY crash_id)
        QUALIFY count(*) OVER crash = 2 AND sum(at_fault::INT) OVER crash = 1
    ),
    ages AS (
        SELECT crash_id, unit_nbr, max(prsn_age) AS age
        FROM crash_persons
        WHERE prsn_age BETWEEN 0 AND 110
          AND prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
        GROUP BY crash_id, unit_nbr
    )
SELECT
    age // 10 * 10 AS age_band,
    count(*) FILTER (at_fault) AS n_at_fault,
    count(*) FILTER (NOT at_fault) AS n_blameless,
    n_at_fault / nullif(n_blameless, 0) AS fault_ratio
FROM units JOIN ages USING (crash_id, unit_nbr)
GROUP BY age_band
