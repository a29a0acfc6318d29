WITH paid AS (
    SELECT
        account,
        billing_month,
        lead(billing_month) OVER (PARTITION BY account ORDER BY billing_month) AS next_paid
    FROM payments
    GROUP BY account, billing_month
    HAVING sum(sum) > 0
)
SELECT
    account,
    (billing_month + INTERVAL 1 MONTH)::DATE AS first_month,
    (next_paid - INTERVAL 1 MONTH)::DATE AS last_month,
    (date_diff('month', billing_month, next_paid) - 1)::INTEGER AS months
FROM paid
WHERE months > 0
