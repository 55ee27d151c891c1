SELECT n_units AS n FROM ({{two_wheeler_count}})
