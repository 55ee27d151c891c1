SELECT vin, crash_id, min(crash_ts) AS seen
FROM crash_units
WHERE crash_id IS NOT NULL AND regexp_full_match(vin, '[A-Z0-9]{17}')
GROUP BY vin, crash_id
