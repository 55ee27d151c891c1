WITH RECURSIVE
    crashes AS (
        SELECT crash_id, bool_or(fatal) IS TRUE AS fatal
        FROM (
            SELECT crash_id, prsn_injry_sev_id = 'KILLED' AS fatal FROM crash_persons
            UNION ALL SELECT crash_id, false FROM crash_units
        )
        WHERE crash_id IS NOT NULL
        GROUP BY crash_id
    ),
    items AS (
        SELECT DISTINCT crash_id, kind || '=' || value AS item
        FROM (
            SELECT crash_id, 'body' AS kind, veh_body_styl_id AS value FROM crash_units
            UNION ALL SELECT crash_id, 'factor', contrib_factr_id FROM crash_units
            UNION ALL SELECT crash_id, 'airbag', prsn_airbag_id FROM crash_persons
            UNION ALL SELECT crash_id, 'restraint', prsn_rest_id FROM crash_persons
            UNION ALL SELECT crash_id, 'alcohol', prsn_alc_rslt_id FROM crash_persons
        )
        WHERE value NOT IN ('NA', 'UNKNOWN')
    ),
    held(crash_id, fatal, pattern, n_items, last_item) AS (
        SELECT crash_id, fatal, NULL::TEXT, 0, '' FROM crashes
        UNION ALL
        SELECT crash_id, fatal, concat_ws('|', pattern, item), n_items + 1, item
        FROM held JOIN items USING (crash_id)
        WHERE item > last_item
        QUALIFY count(*) OVER (PARTITION BY pattern, item)
            >= (SELECT greatest(10, count(*) / 100) FROM crashes)
    )
SELECT
    pattern,
    n_items,
    count(*) AS n_crashes,
    count(*) FILTER (fatal) AS n_fatal,
    n_fatal / n_crashes / (SELECT nullif(avg(fatal::INT), 0) FROM crashes) AS lift
FROM held
WHERE n_items > 0
GROUP BY pattern, n_items
