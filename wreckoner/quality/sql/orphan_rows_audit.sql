SELECT source, crash_id, unit_nbr, reason, count(*) AS n_rows
FROM (
    SELECT
        *,
        CASE
            WHEN crash_id IS NULL THEN 'null_crash'
            WHEN NOT EXISTS (SELECT 1 FROM crash_units WHERE crash_id = r.crash_id) THEN 'no_crash'
            WHEN source <> 'crash_damages' AND NOT EXISTS (
                SELECT 1 FROM crash_units WHERE crash_id = r.crash_id AND unit_nbr = r.unit_nbr
            ) THEN 'no_unit'
        END AS reason
    FROM (
        SELECT 'crash_persons' AS source, crash_id, unit_nbr FROM crash_persons
        UNION ALL SELECT 'crash_charges', crash_id, unit_nbr FROM crash_charges
        UNION ALL SELECT 'crash_damages', crash_id, NULL FROM crash_damages
        UNION ALL SELECT 'crash_restrictions', crash_id, unit_nbr FROM crash_restrictions
        UNION ALL SELECT 'crash_endorsements', crash_id, unit_nbr FROM crash_endorsements
    ) r
)
WHERE reason IS NOT NULL
GROUP BY ALL
