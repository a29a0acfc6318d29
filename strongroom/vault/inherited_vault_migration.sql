WITH reached AS (
    SELECT
        pay_pk,
        user_id,
        nullif(upper(trim(account, ' ')), '') AS account,
        nullif(upper(trim(billing_period, ' ')), '') AS billing_period
    FROM link_account_pay_stored
    LEFT JOIN hub_user_stored USING (user_pk)
    LEFT JOIN hub_account_stored USING (account_pk)
    LEFT JOIN hub_billing_period_stored USING (billing_period_pk)
),
resolved AS (
    SELECT pay_pk, min(COLUMNS(* EXCLUDE pay_pk)) FROM reached GROUP BY pay_pk
    HAVING count(DISTINCT reached.user_id) = 1
        AND count(DISTINCT reached.account) = 1
        AND count(DISTINCT reached.billing_period) = 1
),
inherited AS (
    SELECT
        user_id, account, upper(trim(pay_doc_type, ' ')) AS pay_doc_type, pay_doc_num,
        billing_period, pay_date, sum, load_date
    FROM sat_pay_stored JOIN resolved USING (pay_pk)
    WHERE trim(pay_doc_type, ' ') != '' AND pay_doc_num IS NOT NULL
)
SELECT
    * EXCLUDE load_date,
    md5(array_to_string([strlen(part) || ':' || part FOR part IN
        [user_id::VARCHAR, account, pay_doc_type, pay_doc_num::VARCHAR, billing_period]], ''))
        AS pay_pk,
    min(load_date) AS load_date,
    count(*) AS rows_folded
FROM inherited GROUP BY ALL
