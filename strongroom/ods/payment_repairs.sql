WITH rewritten AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(pay_date, ' *\d\d\.\d\d\.\d{4} *') AND pay_date NOT LIKE '%0000%'
            THEN try_strptime(trim(pay_date, ' '), '%d.%m.%Y')::DATE
        END AS new_date,
        CASE
            WHEN regexp_full_match(billing_period_key, '(0?[1-9]|1[0-2])/\d{4}')
            THEN billing_period_key[-4:] || '-' || billing_period_key[:-6]
        END AS new_period,
        coalesce(year(new_date), pay_year) AS new_year
    FROM staged
)
SELECT
    user_id, pay_doc_type, pay_doc_num, account, phone,
    coalesce(new_period, billing_period) AS billing_period,
    coalesce(new_date::VARCHAR, pay_date) AS pay_date,
    sum, received_at,
    rewritten.pay_date AS delivered_pay_date,
    rewritten.billing_period AS delivered_billing_period,
    concat_ws(
        ',',
        CASE
            WHEN user_key || account_key || pay_doc_type_key || pay_doc_num_key
                || billing_period_key IS NULL
            THEN 'missing_key'
        END,
        CASE WHEN new_year IS NULL THEN 'bad_date' END,
        CASE WHEN new_year NOT BETWEEN 2013 AND 2020 THEN 'no_run' END,
        CASE
            WHEN coalesce(new_period, billing_period_key) NOT SIMILAR TO '\d{4}-(0?[1-9]|1[0-2])'
            THEN 'bad_period'
        END
    ) AS reasons
FROM rewritten
WHERE new_date IS NOT NULL OR new_period IS NOT NULL
