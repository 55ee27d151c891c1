WITH RECURSIVE
    sightings AS ({{vehicle_sightings}}),
    names(crash_id, network) USING KEY (crash_id) AS (
        SELECT crash_id, min(vin) FROM sightings GROUP BY crash_id
        UNION ALL
        SELECT b.crash_id, min(changed.network)
        FROM names changed
        JOIN sightings a ON a.crash_id = changed.crash_id
        JOIN sightings b ON b.vin = a.vin
        JOIN recurring.names known ON known.crash_id = b.crash_id
        WHERE changed.network < known.network
        GROUP BY b.crash_id
    ),
    members AS (SELECT * FROM sightings JOIN names USING (crash_id))
SELECT DISTINCT vin, network, n_vehicles, n_crashes
FROM members
JOIN (
    SELECT network, count(DISTINCT vin) AS n_vehicles, count(DISTINCT crash_id) AS n_crashes
    FROM members
    GROUP BY network
) USING (network)
