SELECT
    grouping(billing_year, legal_type, district, billing_mode)::INTEGER AS rolled_up,
    billing_year, legal_type, district, billing_mode,
    count(DISTINCT user_id) AS payers,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM reported
GROUP BY CUBE (billing_year, legal_type, district, billing_mode)
HAVING count(*) > 0
