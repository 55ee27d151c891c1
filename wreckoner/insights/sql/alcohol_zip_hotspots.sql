WITH zips AS (
    SELECT
        left(drvr_zip, 5) AS zip,
        count(DISTINCT person) AS n_tested,
        count(DISTINCT person) FILTER (prsn_alc_rslt_id = 'Positive') AS n_positive,
        sum(n_positive) OVER () / sum(n_tested) OVER () AS p
    FROM (SELECT *, crash_id || '/' || unit_nbr || '/' || prsn_nbr AS person FROM crash_persons)
    WHERE person IS NOT NULL
      AND prsn_alc_rslt_id IN ('Positive', 'Negative')
      AND regexp_full_match(zip, '[0-9]{5}')
    GROUP BY zip
)
SELECT
    * EXCLUDE p,
    (n_positive - n_tested * p) / nullif(sqrt(n_tested * p * (1 - p)), 0) AS z_score,
    coalesce(n_tested >= 20 AND z_score >= 3, false) AS hotspot
FROM zips
