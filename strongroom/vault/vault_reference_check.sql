WITH own_keys(table_name, column_name, key) AS (
    SELECT 'hub_user_stored', 'user_pk', user_pk FROM hub_user_stored
    UNION ALL SELECT 'hub_account_stored', 'account_pk', account_pk FROM hub_account_stored
    UNION ALL SELECT 'hub_billing_period_stored', 'billing_period_pk', billing_period_pk
        FROM hub_billing_period_stored
    UNION ALL SELECT 'link_user_account_stored', 'user_account_pk', user_account_pk
        FROM link_user_account_stored
    UNION ALL SELECT 'link_account_pay_stored', 'pay_pk', pay_pk FROM link_account_pay_stored
),
business_keys(table_name, column_name, key, value) AS (
    SELECT 'hub_user_stored', 'user_id', user_pk, user_id::VARCHAR FROM hub_user_stored
    UNION ALL SELECT 'hub_account_stored', 'account', account_pk, upper(trim(account, ' '))
        FROM hub_account_stored
    UNION ALL SELECT 'hub_billing_period_stored', 'billing_period', billing_period_pk,
        upper(trim(billing_period, ' ')) FROM hub_billing_period_stored
),
used(table_name, column_name, key) AS (
    SELECT 'link_user_account_stored', unnest(['user_pk', 'account_pk']),
        unnest([user_pk, account_pk]) FROM link_user_account_stored
    UNION ALL SELECT 'link_account_pay_stored',
        unnest(['user_pk', 'account_pk', 'billing_period_pk']),
        unnest([user_pk, account_pk, billing_period_pk]) FROM link_account_pay_stored
    UNION ALL SELECT 'sat_pay_stored', 'pay_pk', pay_pk FROM sat_pay_stored
    UNION ALL SELECT 'sat_user_stored', 'user_id', user_id FROM sat_user_stored
),
parents AS (
    SELECT column_name, key FROM own_keys UNION SELECT 'user_id', user_id FROM hub_user_stored
)
SELECT table_name, column_name, 'repeated_key' AS finding, key::VARCHAR AS key_value,
    count(*) AS row_count
FROM own_keys GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, column_name, 'repeated_business_key', value, count(*)
FROM business_keys WHERE value != '' GROUP BY ALL HAVING count(DISTINCT key) > 1
UNION ALL
SELECT table_name, column_name, 'missing_parent', key::VARCHAR, count(*)
FROM used ANTI JOIN parents USING (column_name, key) GROUP BY ALL
