WITH months AS (
    SELECT
        account,
        billing_month,
        count(*) AS payments,
        count(DISTINCT user_id) AS payers,
        coalesce(sum(sum), 0)::DECIMAL(28, 2) AS month_sum
    FROM payments
    GROUP BY ALL
)
SELECT
    *,
    sum(month_sum) OVER (PARTITION BY account ORDER BY billing_month) AS running_sum,
    sum(month_sum) OVER (
        PARTITION BY account ORDER BY billing_month RANGE INTERVAL 11 MONTHS PRECEDING
    ) AS trailing_sum
FROM months
