SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period,
    pay_pk, user_pk, account_pk, payment_pk, billing_period_pk,
    min(load_date) AS load_date
FROM in_runs
WHERE has_pay_key
GROUP BY ALL
