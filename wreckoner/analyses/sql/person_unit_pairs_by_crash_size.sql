WITH
    persons AS (SELECT crash_id, count(*) AS n FROM crash_persons GROUP BY crash_id),
    units AS (SELECT crash_id, count(*) AS n FROM crash_units GROUP BY crash_id),
    pairs AS (
        SELECT crash_id, count(*) AS n, count(*) FILTER (p.unit_nbr = u.unit_nbr) AS own
        FROM crash_persons p JOIN crash_units u USING (crash_id)
        GROUP BY crash_id
    )
SELECT
    coalesce(persons.n, 0) AS n_person_rows,
    coalesce(units.n, 0) AS n_unit_rows,
    count(*) AS n_crashes,
    coalesce(sum(pairs.n), 0)::BIGINT AS n_pairs,
    coalesce(sum(pairs.own), 0)::BIGINT AS n_own_pairs
FROM persons FULL JOIN units USING (crash_id) LEFT JOIN pairs USING (crash_id)
WHERE crash_id IS NOT NULL
GROUP BY ALL
