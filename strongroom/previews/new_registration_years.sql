SELECT * FROM new_members WHERE dimension = 'registration_year'
