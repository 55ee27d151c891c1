SELECT drvr_lic_state_id AS state, count(crash_id) AS n_persons
FROM crash_persons p
WHERE NOT EXISTS (
    SELECT 1 FROM crash_persons f WHERE f.crash_id = p.crash_id AND f.prsn_gndr_id = 'FEMALE'
)
GROUP BY state
ORDER BY n_persons DESC, state NULLS LAST
LIMIT 1
