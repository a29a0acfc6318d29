SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum,
    lag(pay_doc_type) OVER alike AS earlier_doc_type,
    lag(pay_doc_num) OVER alike AS earlier_doc_num,
    (pay_date - lag(pay_date) OVER alike)::INTEGER AS days_apart
FROM payments
WHERE sum > 0
WINDOW alike AS (
    PARTITION BY user_id, account, billing_period, sum ORDER BY pay_date, pay_doc_type, pay_doc_num
)
QUALIFY days_apart <= 3
