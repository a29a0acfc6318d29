SELECT user_id, phone, effective_from, user_hashdif, load_date FROM user_satellite
