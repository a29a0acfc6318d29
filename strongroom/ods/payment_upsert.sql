SELECT
    user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum,
    (SELECT min(received_at) FROM keyed WHERE pay_pk = last_received.pay_pk) AS first_received_at,
    received_at AS last_received_at
FROM last_received
WHERE record_source = 'stg_payment'
