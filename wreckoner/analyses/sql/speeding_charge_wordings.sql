SELECT upper(charge) AS wording, count(*) AS n_rows
FROM crash_charges
WHERE contains(wording, 'SPEED')
GROUP BY wording
