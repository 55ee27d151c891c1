SELECT crash_id, unit_nbr, prsn_nbr, rule, count(*) AS n_rows
FROM (
    SELECT *, 'missing_key' AS rule FROM crash_persons
    WHERE crash_id IS NULL OR unit_nbr IS NULL OR prsn_nbr IS NULL
    UNION ALL
    SELECT *, 'death_count' FROM crash_persons
    WHERE death_cnt IS DISTINCT FROM (CASE WHEN prsn_injry_sev_id = 'KILLED' THEN 1 ELSE 0 END)
    UNION ALL
    SELECT *, 'age_range' FROM crash_persons WHERE prsn_age < 0 OR prsn_age > 110
    UNION ALL
    SELECT *, 'zip_format' FROM crash_persons
    WHERE NOT regexp_full_match(drvr_zip, 'NA|UNKNOWN|[0-9]{5}|[0-9]{5}-[0-9]{4}')
    UNION ALL
    SELECT *, 'license_conflict' FROM crash_persons
    WHERE drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
      AND drvr_lic_cls_id = 'UNLICENSED'
)
GROUP BY ALL
