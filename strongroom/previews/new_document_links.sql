SELECT pay_pk, account_pk, payment_pk, billing_period_pk, min(load_date) AS load_date, record_source
FROM in_runs
WHERE has_pay_key
GROUP BY ALL
HAVING min(pay_year) = 2020
