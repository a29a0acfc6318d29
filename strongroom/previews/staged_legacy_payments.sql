SELECT * EXCLUDE (received_at, phone_key, pay_year)
FROM both_staged
WHERE record_source = 'stg_payment_legacy' AND pay_year = 2020
