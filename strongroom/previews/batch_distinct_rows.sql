SELECT DISTINCT * FROM phone_batch
