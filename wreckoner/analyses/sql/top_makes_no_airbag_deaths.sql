SELECT * FROM ({{no_airbag_death_pairs_by_make}}) ORDER BY n_pairs DESC, make NULLS LAST LIMIT 5
