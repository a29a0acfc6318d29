SELECT account, row_number() OVER (ORDER BY load_year, account) AS id, load_year
FROM (SELECT account, min(pay_year) AS load_year FROM in_runs GROUP BY account)
WHERE account IS NOT NULL
