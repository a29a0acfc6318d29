SELECT 'hub_user' AS table_name, user_id, NULL::VARCHAR AS account, user_pk AS hash_key
FROM cleaned
WHERE user_id IS NOT NULL
UNION
SELECT 'hub_account', NULL, account, account_pk FROM cleaned WHERE account IS NOT NULL
UNION
SELECT 'link_user_account', user_id, account, user_account_pk
FROM cleaned
WHERE user_id IS NOT NULL AND account IS NOT NULL
