SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at,
    effective_from, user_hashdif, payment_hashdif
FROM staged
