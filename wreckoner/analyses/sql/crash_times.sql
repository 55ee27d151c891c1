SELECT crash_id, min(crash_ts) AS crash_time
FROM (
    SELECT crash_id, crash_ts FROM crash_persons
    UNION ALL SELECT crash_id, crash_ts FROM crash_units
)
WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL
GROUP BY crash_id
