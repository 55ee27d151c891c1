SELECT fin_resp_type_id AS cover, count(*) AS n_rows
FROM crash_units
WHERE contains(cover, 'INSURANCE')
GROUP BY cover
