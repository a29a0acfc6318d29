SELECT
    user_id,
    as_of,
    (SELECT max(load_date) FROM sat_user_stored WHERE user_id = id AND load_date <= as_of)
        AS phone_load_date,
    (
        SELECT first(phone ORDER BY load_date DESC, effective_from DESC, phone DESC)
        FROM sat_user_stored
        WHERE user_id = id AND load_date <= as_of
    ) AS phone,
    (
        SELECT first(change_id ORDER BY changed_at DESC, change_id DESC)
        FROM mdm_user_change
        WHERE user_id = id AND changed_at <= as_of
    ) AS change_id
FROM users
JOIN range(TIMESTAMP '2013-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 YEAR) AS stamps (as_of)
    ON registered_at <= as_of
