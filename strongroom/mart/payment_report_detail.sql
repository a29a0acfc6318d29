SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum AS payment_sum,
    billing_year, legal_type, district, billing_mode, registration_year, is_vip
FROM reported
