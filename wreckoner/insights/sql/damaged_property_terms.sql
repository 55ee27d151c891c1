SELECT
    term,
    count(DISTINCT crash_id) AS n_crashes,
    count(DISTINCT fatal.crash_id) AS n_fatal,
    n_fatal / n_crashes AS fatal_share
FROM (
    SELECT crash_id, unnest(regexp_split_to_array(upper(damaged_property), '\PL+')) AS term
    FROM crash_damages
)
LEFT JOIN (SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED') fatal
    USING (crash_id)
WHERE length(term) >= 3
GROUP BY term
HAVING n_crashes >= 2
