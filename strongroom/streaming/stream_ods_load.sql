SELECT DISTINCT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, pay_year
FROM staged
