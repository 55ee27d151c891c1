SELECT count(*) AS n_crashes
FROM (
    SELECT crash_id
    FROM crash_persons
    WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
    GROUP BY crash_id
    HAVING sum(death_cnt) > 2
)
