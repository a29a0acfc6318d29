SELECT name AS table_name, year::INTEGER AS load_year, count(pay_year) AS row_count
FROM (
    SELECT name, unnest(range(2013, 2021)) AS year
    FROM unnest([
        'ods_payment', 'ods_payment_hashed', 'hub_user', 'hub_account', 'hub_billing_period',
        'link_user_account', 'link_account_billing_payment', 'link_account_pay',
        'sat_user', 'sat_payment', 'sat_pay'
    ]) AS names (name)
)
LEFT JOIN vault_rows ON record_source = 'stg_payment' AND table_name = name AND pay_year = year
GROUP BY name, year
