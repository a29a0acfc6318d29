SELECT *
FROM sat_user_stored
QUALIFY 1 = rank() OVER (PARTITION BY user_id ORDER BY load_date DESC NULLS FIRST)
