WITH
    masters AS (SELECT crash_id AS filing, master_crash_id FROM ({{double_filed_crash_groups}})),
    merged_units AS (
        SELECT t.* REPLACE (coalesce(master_crash_id, t.crash_id) AS crash_id)
        FROM crash_units t LEFT JOIN masters ON filing = t.crash_id
        QUALIFY filing IS NULL OR filing = min(filing) OVER (PARTITION BY master_crash_id, unit_nbr)
    ),
    merged_persons AS (
        SELECT t.* REPLACE (coalesce(master_crash_id, t.crash_id) AS crash_id)
        FROM crash_persons t LEFT JOIN masters ON filing = t.crash_id
        QUALIFY filing IS NULL
            OR filing = min(filing) OVER (PARTITION BY master_crash_id, unit_nbr, prsn_nbr)
    ),
    merged_charges AS (
        SELECT t.* REPLACE (coalesce(master_crash_id, t.crash_id) AS crash_id)
        FROM crash_charges t LEFT JOIN masters ON filing = t.crash_id
    ),
    merged_damages AS (
        SELECT t.* REPLACE (coalesce(master_crash_id, t.crash_id) AS crash_id)
        FROM crash_damages t LEFT JOIN masters ON filing = t.crash_id
    )
SELECT *
FROM (
    WITH
        crash_units AS (SELECT * FROM merged_units),
        crash_persons AS (SELECT * FROM merged_persons),
        crash_charges AS (SELECT * FROM merged_charges),
        crash_damages AS (SELECT * FROM merged_damages)
    SELECT * FROM ({{standard_answers}})
)
