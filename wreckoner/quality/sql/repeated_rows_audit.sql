WITH
    contents AS (
        SELECT 'crash_persons' AS source, [crash_id, unit_nbr, prsn_nbr] AS key, n, n_times
        FROM (
            SELECT * EXCLUDE received_ts, count(*) AS n, count(DISTINCT received_ts) AS n_times
            FROM crash_persons GROUP BY ALL
        )
        UNION ALL
        SELECT 'crash_units', [crash_id, unit_nbr], n, n_times
        FROM (
            SELECT * EXCLUDE received_ts, count(*) AS n, count(DISTINCT received_ts) AS n_times
            FROM crash_units GROUP BY ALL
        )
        UNION ALL
        SELECT source, NULL, n, n_times
        FROM (
            SELECT * EXCLUDE received_ts, count(*) AS n, count(DISTINCT received_ts) AS n_times
            FROM (
                SELECT 'crash_charges' AS source, * FROM crash_charges
                UNION ALL BY NAME SELECT 'crash_damages' AS source, * FROM crash_damages
                UNION ALL BY NAME SELECT 'crash_restrictions' AS source, * FROM crash_restrictions
                UNION ALL BY NAME SELECT 'crash_endorsements' AS source, * FROM crash_endorsements
            )
            GROUP BY ALL
        )
    ),
    sources(source, keyed) AS (
        VALUES
            ('crash_persons', true), ('crash_units', true), ('crash_charges', false),
            ('crash_damages', false), ('crash_restrictions', false), ('crash_endorsements', false)
    )
SELECT
    source,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n_times), 0)::BIGINT AS n_distinct_rows,
    count(n) AS n_distinct_contents,
    CASE WHEN keyed THEN count(DISTINCT key) FILTER (whole) END AS n_keys,
    CASE WHEN keyed THEN count(DISTINCT key) FILTER (whole AND versions > 1) END
        AS n_conflicting_keys
FROM sources
LEFT JOIN (
    SELECT
        *,
        list_count(key) = len(key) AS whole,
        count(*) OVER (PARTITION BY source, key) AS versions
    FROM contents
) USING (source)
GROUP BY source, keyed
