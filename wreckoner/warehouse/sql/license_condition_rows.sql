SELECT DISTINCT *
FROM (
    SELECT crash_id, unit_nbr, 'restriction' AS kind, drvr_lic_restric_id AS label
    FROM crash_restrictions
    UNION ALL
    SELECT crash_id, unit_nbr, 'endorsement', drvr_lic_endors_id FROM crash_endorsements
)
WHERE COLUMNS(*) IS NOT NULL
