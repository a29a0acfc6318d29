SELECT
    year::INTEGER AS snapshot_year,
    billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM reported
JOIN range(2010, 2021) AS runs (year) ON pay_year <= year AND registration_year <= year
GROUP BY ALL
