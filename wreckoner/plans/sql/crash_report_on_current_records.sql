WITH
    current_units AS (
        SELECT * FROM ({{unit_supplement_upsert}})
        UNION ALL
        SELECT * EXCLUDE (received_ts), max(received_ts)
        FROM crash_units
        WHERE crash_id IS NULL OR unit_nbr IS NULL
        GROUP BY ALL
    ),
    current_persons AS ({{current_person_rows}})
SELECT *
FROM (
    WITH
        crash_units AS (SELECT * FROM current_units),
        crash_persons AS (SELECT * FROM current_persons)
    SELECT * FROM ({{standard_answers}})
)
