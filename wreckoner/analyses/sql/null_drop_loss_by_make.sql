WITH
    gaps AS (
        UNPIVOT (
            SELECT veh_make_id AS make, count(*) - count(COLUMNS(*)) FROM crash_units GROUP BY make
        )
        ON COLUMNS(* EXCLUDE make) INTO NAME column_name VALUE n_nulls
    ),
    sizes AS (
        SELECT
            veh_make_id AS make,
            count(*) AS n_rows,
            coalesce(
                (SELECT n_rows FROM ({{complete_units_by_make}}) c WHERE c.make = u.veh_make_id), 0
            ) AS n_complete
        FROM crash_units u
        GROUP BY veh_make_id
    )
SELECT
    *,
    (n_rows - n_complete) / n_rows AS lost_share,
    (
        SELECT column_name FROM gaps
        WHERE gaps.make IS NOT DISTINCT FROM sizes.make AND n_nulls > 0
        ORDER BY n_nulls DESC, column_name
        LIMIT 1
    ) AS worst_column
FROM sizes
