SELECT
    user_id,
    (SELECT count(phone) FROM stg_payment WHERE user_id = erased.user_id) AS phones_cleared,
    (SELECT count(*) FROM sat_user_stored WHERE user_id = erased.user_id) AS satellite_rows_removed,
    (SELECT count(*) FROM stg_payment WHERE user_id = erased.user_id) AS payment_rows_kept
FROM last_changes AS erased
WHERE op = 'D'
