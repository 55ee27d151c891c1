WITH sightings AS (
    SELECT * FROM ({{vehicle_sightings}}) QUALIFY count(*) OVER (PARTITION BY vin) >= 2
)
SELECT a.vin AS vin_a, b.vin AS vin_b, count(*) AS n_crashes, min(a.crash_id) AS first_crash_id
FROM sightings a JOIN sightings b ON a.crash_id = b.crash_id AND a.vin < b.vin
GROUP BY vin_a, vin_b
HAVING n_crashes >= 2
