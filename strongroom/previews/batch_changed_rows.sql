SELECT * FROM changed_phones
