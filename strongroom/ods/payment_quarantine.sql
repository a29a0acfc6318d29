SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, received_at,
    concat_ws(
        ',',
        CASE
            WHEN user_key || account_key || pay_doc_type_key || pay_doc_num_key
                || billing_period_key IS NULL
            THEN 'missing_key'
        END,
        CASE WHEN pay_year IS NULL THEN 'bad_date' END,
        CASE WHEN pay_year NOT BETWEEN 2013 AND 2020 THEN 'no_run' END,
        CASE WHEN billing_period_key NOT SIMILAR TO '\d{4}-(0?[1-9]|1[0-2])' THEN 'bad_period' END
    ) AS reasons
FROM staged
WHERE reasons <> ''
