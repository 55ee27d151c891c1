WITH
    versions AS (
        SELECT
            severity,
            date_trunc('month', valid_from)::DATE AS added,
            date_trunc('month', valid_to)::DATE AS withdrawn
        FROM ({{person_injury_history}})
    ),
    months(report_month) AS (
        SELECT unnest(generate_series(min(added), max(added), INTERVAL 1 MONTH))::DATE FROM versions
    ),
    deaths AS (SELECT * FROM versions WHERE severity = 'KILLED')
SELECT
    report_month,
    count(added) FILTER (added = report_month) AS n_added,
    count(added) FILTER (withdrawn = report_month) AS n_withdrawn,
    count(added) FILTER (withdrawn IS NULL OR withdrawn > report_month) AS n_dead
FROM months LEFT JOIN deaths ON added <= report_month
GROUP BY report_month
