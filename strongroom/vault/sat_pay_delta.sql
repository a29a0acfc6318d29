WITH newest AS (
    FROM in_runs
    WHERE has_pay_key AND year(received_at) < 2020
    QUALIFY 1 = rank() OVER (PARTITION BY pay_pk ORDER BY load_date DESC)
)
SELECT DISTINCT
    user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum, load_date
FROM in_runs ANTI JOIN newest USING (pay_pk, payment_hashdif)
WHERE has_pay_key AND pay_year <= 2018
