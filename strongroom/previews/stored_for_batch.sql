SELECT * FROM sat_user_stored SEMI JOIN phone_batch USING (user_id)
