SELECT * FROM new_members WHERE dimension = 'district'
