WITH steps AS (
    SELECT *, lag(pay_date) OVER arrival AS old_pay_date, lag(sum) OVER arrival AS old_sum
    FROM keyed
    WINDOW arrival AS (PARTITION BY pay_pk ORDER BY received_at, pay_date, sum NULLS FIRST)
)
SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period,
    row_number() OVER (PARTITION BY pay_pk ORDER BY received_at, pay_date, sum NULLS FIRST)::INTEGER
        AS change_no,
    received_at, old_pay_date, pay_date AS new_pay_date, old_sum, sum AS new_sum,
    (coalesce(sum, 0)::DECIMAL(19, 2) - coalesce(old_sum, 0))::DECIMAL(19, 2) AS sum_change
FROM steps
WHERE old_pay_date IS NOT NULL AND (old_pay_date, old_sum) IS DISTINCT FROM (pay_date, sum)
