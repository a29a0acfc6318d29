WITH usual AS (
    SELECT
        account,
        list_sort(list(sum))[(count(*) + 1) // 2] AS usual_sum,
        count(*) AS account_payments
    FROM payments
    WHERE sum > 0
    GROUP BY account
)
SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum,
    usual_sum, account_payments
FROM payments JOIN usual USING (account)
WHERE account_payments >= 5 AND sum > 10 * usual_sum::DECIMAL(28, 2)
