SELECT
    registration_year,
    billing_year,
    cohort_size,
    count(DISTINCT user_id) AS payers,
    payers / cohort_size AS retention,
    sum(sum)::DECIMAL(28, 2) AS revenue
FROM payments
JOIN (SELECT *, count(*) OVER (PARTITION BY registration_year) AS cohort_size FROM users)
    USING (user_id)
WHERE sum > 0 AND registration_year IS NOT NULL
GROUP BY registration_year, billing_year, cohort_size
