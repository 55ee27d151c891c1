SELECT * FROM ({{injury_crash_units_by_make}}) ORDER BY n_units DESC, make LIMIT 3 OFFSET 2
