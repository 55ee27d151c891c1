SELECT crash_id, sum(death_cnt)::BIGINT AS n_deaths
FROM crash_persons
GROUP BY crash_id
HAVING n_deaths > 1
