SELECT
    coalesce(strftime(crash_ts, '%Y-%m'), 'unknown') AS crash_month,
    count(*) AS n_rows,
    count(*) FILTER (received_ts >= '2023-07-01') AS n_added,
    count(DISTINCT crash_id) AS n_crashes
FROM crash_units
GROUP BY crash_month
