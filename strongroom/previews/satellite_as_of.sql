SELECT * FROM sat_user_stored WHERE load_date <= TIMESTAMP '2018-01-01'
