SELECT user_key, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key, COLUMNS('_pk$')
FROM staged
