WITH states AS (
    SELECT *, '0001-01-01'::TIMESTAMP AS changed_at FROM users
    UNION ALL BY NAME
    SELECT *
    FROM mdm_user_change
    WHERE op <> 'D'
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC)
)
SELECT
    billing_year, legal_type, district, billing_mode, is_vip,
    count(*) AS payments,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM payments
ASOF JOIN states ON payments.user_id = states.user_id AND pay_date + INTERVAL 1 DAY > changed_at
GROUP BY ALL
