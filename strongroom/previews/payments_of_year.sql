SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at
FROM staged
WHERE pay_year = 2020
