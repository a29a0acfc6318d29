SELECT
    pay_pk, billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    billing_period, sum AS payment_sum
FROM reported
