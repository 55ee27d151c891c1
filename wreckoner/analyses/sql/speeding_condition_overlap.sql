WITH
    crashes AS (
        SELECT crash_id FROM crash_units
        UNION SELECT crash_id FROM crash_persons
        UNION SELECT crash_id FROM crash_charges
    ),
    flagged AS (
        SELECT
            EXISTS (
                SELECT 1 FROM ({{units_in_common_states_and_colors}}) WHERE crash_id = c.crash_id
            ) AS common_vehicle,
            EXISTS (
                SELECT 1 FROM crash_charges
                WHERE crash_id = c.crash_id AND contains(upper(charge), 'SPEED')
            ) AS speeding,
            EXISTS (
                SELECT 1 FROM ({{licensed_person_rows}}) WHERE crash_id = c.crash_id
            ) AS licensed,
            (SELECT count(*) FROM crash_units WHERE crash_id = c.crash_id) AS size
        FROM crashes c
        WHERE crash_id IS NOT NULL
    )
SELECT common_vehicle, speeding, licensed, count(*) AS n_crashes, sum(size)::BIGINT AS n_units
FROM flagged
GROUP BY ALL
