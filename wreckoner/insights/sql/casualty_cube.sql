SELECT
    grouping(prsn_type_id, prsn_gndr_id, prsn_injry_sev_id)::INT AS grouping_level,
    prsn_type_id AS person_type,
    prsn_gndr_id AS gender,
    prsn_injry_sev_id AS severity,
    count(*) AS n_rows,
    coalesce(sum(death_cnt), 0)::BIGINT AS n_deaths,
    count(DISTINCT crash_id) AS n_crashes
FROM crash_persons
GROUP BY CUBE (prsn_type_id, prsn_gndr_id, prsn_injry_sev_id)
HAVING n_rows > 0
