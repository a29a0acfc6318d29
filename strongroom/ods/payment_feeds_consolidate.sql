SELECT *, 'stg_payment' AS record_source FROM stg_payment
UNION ALL BY NAME
SELECT *, 'stg_payment_legacy' AS record_source
FROM stg_payment_legacy AS legacy
ANTI JOIN cleaned
    ON cleaned.pay_doc_type = upper(trim(legacy.pay_doc_type, ' '))
    AND cleaned.pay_doc_num = legacy.pay_doc_num
