WITH yearly AS (
    SELECT
        billing_year, district, user_id, is_vip,
        coalesce(sum(sum), 0)::DECIMAL(28, 2) AS payment_sum
    FROM payments JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT
    billing_year,
    district,
    row_number() OVER (
        PARTITION BY billing_year, district ORDER BY payment_sum DESC, user_id
    )::INTEGER AS place,
    user_id, is_vip, payment_sum
FROM yearly
QUALIFY place <= 10
