SELECT
    pay_doc_type,
    pay_doc_num,
    count(DISTINCT (user_id, account, billing_period)) AS bookings,
    count(DISTINCT user_id) AS users,
    count(DISTINCT account) AS accounts,
    count(DISTINCT billing_period) AS periods,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM cleaned
WHERE has_pay_key
GROUP BY ALL
HAVING bookings > 1
