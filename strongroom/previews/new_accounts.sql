SELECT account_pk, account_key, min(load_date) AS load_date, record_source
FROM in_runs
WHERE account_key IS NOT NULL
GROUP BY ALL
HAVING min(pay_year) = 2020
