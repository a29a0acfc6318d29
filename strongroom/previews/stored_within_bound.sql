SELECT * FROM stored_within_bound
