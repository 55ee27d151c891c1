SELECT 'crashes_with_male_deaths' AS analysis, NULL::TEXT AS label, NULL::TEXT AS sublabel, n
FROM ({{crashes_with_male_deaths}}) answer(n)
UNION ALL
SELECT 'two_wheeler_count', NULL, NULL, n_units FROM ({{two_wheeler_count}})
UNION ALL
SELECT 'top_makes_no_airbag_deaths', make, NULL, n_pairs FROM ({{top_makes_no_airbag_deaths}})
UNION ALL
SELECT 'licensed_hit_and_run_count', NULL, NULL, n_units FROM ({{licensed_hit_and_run_count}})
UNION ALL
SELECT 'top_state_without_females', state, NULL, n_persons FROM ({{top_state_without_females}})
UNION ALL
SELECT 'injury_makes_rank_3_to_5', make, NULL, n_units FROM ({{injury_makes_rank_3_to_5}})
UNION ALL
SELECT 'top_ethnicity_per_body_style', * FROM ({{top_ethnicity_per_body_style}})
UNION ALL
SELECT 'top_alcohol_zip_codes', zip, NULL, n_pairs FROM ({{top_alcohol_zip_codes}})
UNION ALL
SELECT 'severe_insured_no_property_damage', NULL, NULL, n_crashes
FROM ({{severe_insured_no_property_damage}})
UNION ALL
SELECT 'top_speeding_makes', make, NULL, n_units FROM ({{top_speeding_makes}})
