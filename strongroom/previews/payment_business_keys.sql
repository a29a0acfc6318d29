SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at,
    user_key, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key, record_source
FROM staged
