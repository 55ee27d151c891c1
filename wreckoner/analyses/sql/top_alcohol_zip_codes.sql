SELECT * FROM ({{alcohol_pairs_by_zip}}) ORDER BY n_pairs DESC, zip LIMIT 5
