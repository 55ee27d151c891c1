WITH
    crashes AS (
        SELECT
            date_trunc('month', min(crash_ts))::DATE AS month,
            bool_or(prsn_injry_sev_id = 'KILLED') AS fatal
        FROM crash_persons
        WHERE crash_id IS NOT NULL
        GROUP BY crash_id
    ),
    months AS (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE
            AS crash_month
        FROM crashes
    )
SELECT * EXCLUDE base, (n_crashes - base) / nullif(base, 0) AS yearly_change
FROM (
    SELECT
        crash_month,
        (SELECT count(*) FROM crashes WHERE month = crash_month) AS n_crashes,
        (SELECT count(*) FROM crashes WHERE month = crash_month AND fatal) AS n_fatal,
        (
            SELECT count(*) FROM crashes
            WHERE month BETWEEN crash_month - INTERVAL 11 MONTH AND crash_month AND fatal
        ) AS n_fatal_12m,
        (SELECT count(*) FROM crashes WHERE month = crash_month - INTERVAL 12 MONTH) AS base
    FROM months
)
