WITH RECURSIVE reached AS (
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
),
offers AS (
    SELECT DISTINCT
        struct_pack(user_id, account, pay_doc_type, pay_doc_num, billing_period) AS key,
        pay_date, sum, load_date
    FROM keyed WHERE pay_year >= 2013
),
-- The whole satellite as it stands after each run.
satellite(after_run, run_year, key, pay_date, sum, load_date) AS (
    SELECT
        2012, NULL::INTEGER,
        struct_pack(user_id, account, pay_doc_type, pay_doc_num, billing_period),
        pay_date, sum, load_date
    FROM inherited
    UNION ALL SELECT 2012, NULL, NULL, NULL, NULL, NULL
    UNION ALL (
        SELECT after_run + 1, * EXCLUDE after_run FROM satellite WHERE after_run < 2020
        UNION ALL
        SELECT run, run, offers.*
        FROM offers
        JOIN (SELECT max(after_run) + 1 AS run FROM satellite)
            ON year(load_date) <= run AND run <= 2020
        ANTI JOIN (
            FROM satellite
            QUALIFY rank() OVER (PARTITION BY key ORDER BY load_date DESC NULLS FIRST) = 1
        ) AS newest
            ON offers.key = newest.key
            AND offers.pay_date = newest.pay_date
            AND offers.sum IS NOT DISTINCT FROM newest.sum
    )
)
SELECT run_year, key.*, pay_date, sum, load_date
FROM satellite WHERE after_run = run_year
