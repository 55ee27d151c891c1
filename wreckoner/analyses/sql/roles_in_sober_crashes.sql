SELECT prsn_type_id AS person_type, count(*) AS n_persons
FROM crash_persons p
WHERE NOT EXISTS (
    SELECT 1 FROM crash_persons d WHERE d.crash_id = p.crash_id AND d.prsn_alc_rslt_id = 'Positive'
)
GROUP BY person_type
