SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at
FROM with_keys
WHERE pay_year BETWEEN 2013 AND 2020
    AND record_source = if(pay_year = 2020, 'stg_payment', 'stg_payment_legacy')
