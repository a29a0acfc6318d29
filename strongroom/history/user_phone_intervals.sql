WITH days AS (
    SELECT user_id, pay_date, first(phone ORDER BY received_at DESC, phone DESC) AS phone
    FROM in_runs
    WHERE user_id IS NOT NULL AND in_runs.phone IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY pay_date)
            - row_number() OVER (PARTITION BY user_id, phone ORDER BY pay_date) AS stretch
    FROM days
)
SELECT
    user_id,
    min(pay_date) AS effective_from,
    lead(min(pay_date)) OVER (PARTITION BY user_id ORDER BY min(pay_date)) AS effective_to,
    phone,
    count(*) AS pay_days
FROM stretches
GROUP BY user_id, phone, stretch
