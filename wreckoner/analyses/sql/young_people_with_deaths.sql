SELECT prsn_age AS age, count(*) AS n_rows
FROM crash_persons
WHERE prsn_age >= 16 AND prsn_age <= 24 AND death_cnt > 0
GROUP BY age
