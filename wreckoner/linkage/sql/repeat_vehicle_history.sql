WITH sightings AS (SELECT * FROM ({{vehicle_sightings}}) WHERE seen IS NOT NULL)
SELECT
    vin,
    crash_id,
    (row_number() OVER in_order)::INT AS crash_no,
    (epoch_us(seen) - epoch_us(lag(seen) OVER in_order)) // 60000000 AS gap_minutes,
    (
        SELECT count(*) FROM sightings e
        WHERE e.vin = s.vin AND e.seen < s.seen AND e.seen >= s.seen - INTERVAL 365 DAYS
    ) AS n_prior_year
FROM sightings s
WINDOW in_order AS (PARTITION BY vin ORDER BY seen, crash_id)
QUALIFY count(*) OVER (PARTITION BY vin) >= 2
