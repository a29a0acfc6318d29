SELECT DISTINCT payment_pk, payment_hashdif, pay_date, sum, effective_from, load_date, record_source
FROM in_runs
WHERE pay_year = 2020 AND pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL
