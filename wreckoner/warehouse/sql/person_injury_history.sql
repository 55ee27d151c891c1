WITH changes AS (
    SELECT crash_id, unit_nbr, prsn_nbr, received_ts, max(prsn_injry_sev_id) AS severity
    FROM crash_persons
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr, prsn_nbr, received_ts
    WINDOW person AS (PARTITION BY crash_id, unit_nbr, prsn_nbr ORDER BY received_ts)
    QUALIFY row_number() OVER person = 1 OR severity IS DISTINCT FROM lag(severity) OVER person
)
SELECT
    crash_id,
    unit_nbr,
    prsn_nbr,
    (row_number() OVER person)::INT AS version_no,
    severity,
    received_ts AS valid_from,
    lead(received_ts) OVER person AS valid_to
FROM changes
WINDOW person AS (PARTITION BY crash_id, unit_nbr, prsn_nbr ORDER BY received_ts)
