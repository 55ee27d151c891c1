WITH RECURSIVE
    sightings AS ({{vehicle_sightings}}),
    links AS (
        SELECT DISTINCT a.crash_id AS here, b.crash_id AS there
        FROM sightings a JOIN sightings b ON a.vin = b.vin AND a.crash_id <> b.crash_id
        WHERE abs(epoch_us(a.seen) - epoch_us(b.seen)) <= 3600000000
    ),
    reached(crash_id, other_id) AS (
        SELECT here, there FROM links
        UNION
        SELECT crash_id, there FROM reached JOIN links ON other_id = here
    )
SELECT crash_id, min(other_id) AS master_crash_id, count(*) AS group_size
FROM reached
GROUP BY crash_id
