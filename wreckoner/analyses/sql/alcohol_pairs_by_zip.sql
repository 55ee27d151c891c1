SELECT drvr_zip AS zip, count(*) AS n_pairs
FROM crash_persons JOIN ({{car_rows}}) USING (crash_id)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL
GROUP BY zip
