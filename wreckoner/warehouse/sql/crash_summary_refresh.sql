WITH first_state AS (
    WITH
        crash_units AS (SELECT * FROM main.crash_units WHERE received_ts < '2023-07-01'),
        crash_persons AS (SELECT * FROM main.crash_persons WHERE received_ts < '2023-07-01'),
        crash_charges AS (SELECT * FROM main.crash_charges WHERE received_ts < '2023-07-01'),
        crash_damages AS (SELECT * FROM main.crash_damages WHERE received_ts < '2023-07-01')
    SELECT * FROM ({{crash_summary_table}})
)
SELECT
    last_state.*,
    CASE
        WHEN first_state.crash_id IS NULL THEN 'inserted'
        WHEN first_state IS NOT DISTINCT FROM last_state THEN 'unchanged'
        ELSE 'updated'
    END AS status
FROM ({{crash_summary_table}}) last_state
LEFT JOIN first_state ON first_state.crash_id = last_state.crash_id
