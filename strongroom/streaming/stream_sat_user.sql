WITH changes AS (
    FROM (SELECT DISTINCT user_id, received_at, phone FROM cleaned)
    WHERE user_id IS NOT NULL AND phone IS NOT NULL
    QUALIFY phone IS DISTINCT FROM
        lag(phone) OVER (PARTITION BY user_id ORDER BY received_at, phone)
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY received_at, phone)::INTEGER AS version_no,
    phone,
    received_at AS load_date
FROM changes
