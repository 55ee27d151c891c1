WITH
    units AS (
        SELECT
            crash_id,
            count(DISTINCT unit_nbr) AS n_units,
            bool_or(veh_hnr_fl = 'Y') AS hit_and_run,
            bool_or(contains(veh_body_styl_id, 'MOTORCYCLE')) AS two_wheeler
        FROM crash_units
        GROUP BY crash_id
    ),
    persons AS (
        SELECT
            crash_id,
            count(DISTINCT person) AS n_persons,
            count(DISTINCT person) FILTER (prsn_injry_sev_id = 'KILLED') AS n_killed,
            bool_or(prsn_alc_rslt_id = 'Positive') AS alcohol
        FROM (SELECT *, unit_nbr || '/' || prsn_nbr AS person FROM crash_persons)
        GROUP BY crash_id
    ),
    charges AS (
        SELECT crash_id, bool_or(contains(upper(charge), 'SPEED')) AS speeding
        FROM crash_charges
        GROUP BY crash_id
    ),
    damages AS (SELECT DISTINCT crash_id, true AS property_damage FROM crash_damages)
SELECT
    crash_id,
    crash_time::DATE AS crash_date,
    coalesce(n_units, 0) AS n_units,
    coalesce(n_persons, 0) AS n_persons,
    coalesce(n_killed, 0) AS n_killed,
    hit_and_run IS TRUE AS hit_and_run,
    two_wheeler IS TRUE AS two_wheeler,
    alcohol IS TRUE AS alcohol,
    speeding IS TRUE AS speeding,
    property_damage IS TRUE AS property_damage
FROM units
FULL JOIN persons USING (crash_id)
FULL JOIN charges USING (crash_id)
FULL JOIN damages USING (crash_id)
LEFT JOIN ({{crash_times}}) USING (crash_id)
WHERE crash_id IS NOT NULL
