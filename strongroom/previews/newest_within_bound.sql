SELECT * FROM newest_within_bound
