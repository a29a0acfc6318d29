SELECT
    billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM versions
LEFT JOIN (FROM survivors WHERE survivor_id IN (SELECT id FROM loaded_users)) USING (user_id)
JOIN loaded_users ON id = coalesce(survivor_id, versions.user_id)
WHERE billing_year IS NOT NULL
GROUP BY ALL
