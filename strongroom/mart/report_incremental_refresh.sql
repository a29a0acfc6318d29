SELECT
    billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    (sum(coalesce(sum, 0)) FILTER (pay_year < 2020 AND registration_year < 2020))::DECIMAL(28, 2)
        AS old_sum,
    sum(coalesce(sum, 0))::DECIMAL(28, 2) AS new_sum
FROM reported
GROUP BY ALL
HAVING old_sum IS DISTINCT FROM new_sum
