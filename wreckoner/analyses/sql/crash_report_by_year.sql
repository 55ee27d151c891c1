WITH
    years AS (SELECT crash_id, year(crash_time)::INT AS in_year FROM ({{crash_times}})),
    persons AS (SELECT * FROM crash_persons JOIN years USING (crash_id)),
    units AS (SELECT * FROM crash_units JOIN years USING (crash_id)),
    charges AS (SELECT * FROM crash_charges JOIN years USING (crash_id)),
    damages AS (SELECT * FROM crash_damages JOIN years USING (crash_id))
SELECT crash_year, unnest(answers, recursive := true)
FROM (
    SELECT
        crash_year,
        (
            WITH
                crash_persons AS (SELECT * FROM persons WHERE in_year = crash_year),
                crash_units AS (SELECT * FROM units WHERE in_year = crash_year),
                crash_charges AS (SELECT * FROM charges WHERE in_year = crash_year),
                crash_damages AS (SELECT * FROM damages WHERE in_year = crash_year)
            SELECT list(answer) FROM ({{standard_answers}}) answer
        ) AS answers
    FROM (SELECT DISTINCT in_year AS crash_year FROM years)
)
