SELECT DISTINCT
    pay_doc_type, pay_doc_num, pay_date, sum, payment_pk, payment_hashdif, effective_from, load_date
FROM in_runs
WHERE pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL
