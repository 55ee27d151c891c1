SELECT
    crash_id,
    unit_nbr,
    (count(*) FILTER (kind = 'restriction'))::INT AS n_restrictions,
    string_agg(label, '|' ORDER BY label) FILTER (kind = 'restriction') AS restrictions,
    (count(*) FILTER (kind = 'endorsement'))::INT AS n_endorsements,
    string_agg(label, '|' ORDER BY label) FILTER (kind = 'endorsement') AS endorsements
FROM (
    SELECT DISTINCT crash_id, unit_nbr
    FROM crash_persons
    WHERE prsn_type_id IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
)
LEFT JOIN (
    SELECT * FROM ({{license_condition_rows}}) WHERE label NOT IN ('NONE', 'NA', 'UNKNOWN')
) USING (crash_id, unit_nbr)
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
GROUP BY crash_id, unit_nbr
