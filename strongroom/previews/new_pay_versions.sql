SELECT DISTINCT
    pay_pk, payment_hashdif, pay_doc_num, pay_doc_type, pay_date, sum,
    effective_from, load_date, record_source
FROM keyed
WHERE pay_year = 2020
