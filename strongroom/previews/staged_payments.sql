SELECT * EXCLUDE (received_at, phone_key, pay_year) FROM staged WHERE pay_year = 2020
