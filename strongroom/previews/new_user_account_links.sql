SELECT user_account_pk, user_pk, account_pk, min(load_date) AS load_date, record_source
FROM in_runs
WHERE user_key IS NOT NULL AND account_key IS NOT NULL
GROUP BY ALL
HAVING min(pay_year) = 2020
