SELECT * FROM new_members WHERE dimension = 'billing_mode'
