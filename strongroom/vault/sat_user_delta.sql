SELECT DISTINCT user_id, phone, effective_from, load_date FROM changed_phones
