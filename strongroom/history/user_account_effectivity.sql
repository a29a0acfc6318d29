WITH days AS (
    SELECT
        user_id, account, pay_date,
        pay_date - lag(pay_date) OVER (PARTITION BY user_id, account ORDER BY pay_date) AS pause
    FROM in_runs
    WHERE user_id IS NOT NULL AND account IS NOT NULL
    GROUP BY user_id, account, pay_date
),
spans AS (
    SELECT
        *,
        max(if(pause <= 180, NULL, pay_date)) OVER (PARTITION BY user_id, account ORDER BY pay_date)
            AS first_date
    FROM days
)
SELECT
    user_id, account, first_date,
    max(pay_date) AS last_date,
    count(*) AS pay_days,
    DATE '2020-12-31' - max(pay_date) <= 180 AS is_open
FROM spans
GROUP BY ALL
