SELECT
    user_id,
    CASE
        WHEN id IS NULL THEN 'not_in_master'
        WHEN registered_at IS NULL THEN 'no_registration'
        ELSE 'no_run'
    END AS reason,
    count(*) AS row_count,
    min(pay_date) AS first_pay_date,
    max(pay_date) AS last_pay_date,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM in_runs
LEFT JOIN mdm_user ON id = user_id
ANTI JOIN loaded_users USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
