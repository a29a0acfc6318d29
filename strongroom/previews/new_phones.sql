SELECT * EXCLUDE (user_id) FROM user_satellite WHERE year(load_date) = 2020
