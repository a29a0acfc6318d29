SELECT
    billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    count(*) AS payments,
    coalesce(sum(sum), 0)::DECIMAL(28, 2) AS payment_sum
FROM payments JOIN users USING (user_id)
GROUP BY ALL
