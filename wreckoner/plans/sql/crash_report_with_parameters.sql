WITH
    counts(analysis, first_place, last_place, label, n) AS (
        SELECT 'crashes_with_male_deaths', 1, 1, NULL::TEXT, count(*)
        FROM (
            SELECT crash_id
            FROM crash_persons
            WHERE prsn_gndr_id = 'FEMALE' AND prsn_injry_sev_id = 'KILLED'
            GROUP BY crash_id
            HAVING sum(death_cnt) > 0
        )
        UNION ALL
        SELECT 'top_makes_no_airbag_deaths', 1, 20, * FROM ({{no_airbag_death_pairs_by_make}})
        UNION ALL
        SELECT 'top_state_without_females', 1, 10, drvr_lic_state_id, count(crash_id)
        FROM crash_persons
        ANTI JOIN (SELECT crash_id FROM crash_persons WHERE prsn_gndr_id = 'MALE') USING (crash_id)
        GROUP BY drvr_lic_state_id
        UNION ALL
        SELECT 'injury_makes_rank_3_to_5', 2, 12, * FROM ({{injury_crash_units_by_make}})
        UNION ALL
        SELECT 'top_alcohol_zip_codes', 1, 50, * FROM ({{alcohol_pairs_by_zip}})
        UNION ALL
        SELECT 'top_speeding_makes', 1, 10, veh_make_id, count(*)
        FROM crash_units
        WHERE crash_id IN (
              SELECT crash_id
              FROM ({{units_with_state_and_color_places}})
              WHERE state_position <= 5 AND color_position <= 3
          )
          AND crash_id IN (
              SELECT crash_id FROM crash_charges WHERE contains(upper(charge), 'SPEED')
          )
          AND crash_id IN (SELECT crash_id FROM ({{licensed_person_rows}}))
        GROUP BY veh_make_id
    )
SELECT
    analysis,
    (row_number() OVER (PARTITION BY analysis ORDER BY n DESC, label NULLS LAST))::INT AS position,
    label,
    n
FROM counts
QUALIFY position BETWEEN first_place AND last_place
