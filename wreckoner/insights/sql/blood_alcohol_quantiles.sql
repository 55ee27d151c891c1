SELECT
    CASE WHEN prsn_age BETWEEN 0 AND 110 THEN prsn_age // 10 * 10 END AS age_band,
    prsn_gndr_id AS gender,
    count(*) AS n_readings,
    count(*) FILTER (prsn_bac_test_rslt::DECIMAL(4, 3) >= 0.08) AS n_over_limit,
    quantile_cont(prsn_bac_test_rslt::DOUBLE, 0.5) AS p50,
    quantile_cont(prsn_bac_test_rslt::DOUBLE, 0.9) AS p90
FROM crash_persons
WHERE prsn_alc_rslt_id = 'Positive' AND regexp_full_match(prsn_bac_test_rslt, '0\.[0-9]{1,3}')
GROUP BY age_band, gender
