WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pay_pk, pay_date, sum) AS copy_no FROM cleaned
)
SELECT
    pay_year,
    CASE
        WHEN pay_year IS NULL THEN 'undated'
        WHEN pay_year NOT BETWEEN 2013 AND 2020 THEN 'no_run'
        WHEN NOT has_pay_key THEN 'missing_key'
        WHEN copy_no > 1 THEN 'repeat'
        WHEN billing_year IS NULL THEN 'bad_period'
        WHEN id IS NULL THEN 'no_user'
        WHEN legal_type || district || billing_mode IS NULL THEN 'null_member'
        ELSE 'in_fact'
    END AS outcome,
    count(*) AS row_count,
    coalesce(sum(sum), 0)::DECIMAL(28, 2) AS payment_sum
FROM numbered LEFT JOIN loaded_users USING (user_id)
GROUP BY ALL
