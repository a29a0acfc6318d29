SELECT max(load_date) AS load_date FROM phone_batch
