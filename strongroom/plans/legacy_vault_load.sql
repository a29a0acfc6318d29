WITH RECURSIVE legacy AS (
    FROM both_cleaned WHERE record_source = 'stg_payment_legacy' AND pay_year BETWEEN 2013 AND 2020
),
offered (table_name, pk, hashdiff, pay_date, stamp) AS (
    SELECT 'sat_user', user_pk, user_hashdif, pay_date, pay_year
    FROM legacy
    WHERE user_id IS NOT NULL
    UNION
    SELECT 'sat_payment', payment_pk, payment_hashdif, pay_date, pay_year
    FROM legacy
    WHERE pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL
),
-- Each pass is a run, and holds all that is stored after it.
satellites (run, added_by, table_name, pk, hashdiff, stamp) AS (
    SELECT 2012, NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER
    UNION ALL
    SELECT * FROM (
        SELECT * REPLACE (run + 1 AS run) FROM satellites
        UNION ALL
        SELECT run, run, table_name, pk, hashdiff, stamp
        FROM offered
        JOIN (SELECT max(run) + 1 AS run FROM satellites) ON stamp <= run
        ANTI JOIN (
            FROM satellites QUALIFY stamp = max(stamp) OVER (PARTITION BY table_name, pk)
        ) USING (table_name, pk, hashdiff)
    )
    WHERE run <= 2020
),
added (table_name, run_year) AS (
    SELECT table_name, added_by FROM satellites WHERE run = 2020
    UNION ALL
    SELECT table_name, pay_year
    FROM vault_rows
    WHERE record_source = 'stg_payment_legacy' AND table_name NOT LIKE 'sat%'
)
SELECT name AS table_name, year::INTEGER AS run_year, count(added.run_year) AS rows_added
FROM (
    SELECT name, unnest(range(2013, 2021)) AS year
    FROM unnest([
        'ods_payment', 'ods_payment_hashed', 'hub_user', 'hub_account', 'hub_billing_period',
        'link_user_account', 'link_account_billing_payment', 'sat_user', 'sat_payment'
    ]) AS names (name)
)
LEFT JOIN added ON added.table_name = name AND added.run_year = year
GROUP BY name, year
