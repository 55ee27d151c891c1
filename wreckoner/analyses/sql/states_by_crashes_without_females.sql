WITH females AS (
    SELECT DISTINCT crash_id, true AS seen FROM crash_persons WHERE prsn_gndr_id = 'FEMALE'
)
SELECT
    drvr_lic_state_id AS state,
    count(DISTINCT crash_id) AS n_crashes,
    count(DISTINCT crash_id) FILTER (seen IS NULL) AS n_without_females,
    n_without_females / n_crashes AS share,
    (rank() OVER (ORDER BY n_without_females DESC))::INT AS state_rank
FROM crash_persons LEFT JOIN females USING (crash_id)
WHERE crash_id IS NOT NULL AND drvr_lic_state_id NOT IN ('NA', 'UNKNOWN')
GROUP BY state
