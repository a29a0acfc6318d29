SELECT * FROM phone_batch
