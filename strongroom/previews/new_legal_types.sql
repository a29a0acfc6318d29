SELECT * FROM new_members WHERE dimension = 'legal_type'
