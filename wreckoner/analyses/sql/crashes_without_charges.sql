SELECT crash_id, count(*) AS n_rows
FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_charges c WHERE c.crash_id = u.crash_id)
GROUP BY crash_id
