SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at,
    load_date
FROM staged
WHERE pay_year BETWEEN 2013 AND 2020
