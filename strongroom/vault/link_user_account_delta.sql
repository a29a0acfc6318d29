SELECT DISTINCT user_id, account, user_account_pk, user_pk, account_pk, load_date
FROM in_runs
ANTI JOIN (FROM in_runs WHERE pay_year < 2020) USING (user_id, account)
WHERE pay_year = 2020 AND user_id IS NOT NULL AND account IS NOT NULL
