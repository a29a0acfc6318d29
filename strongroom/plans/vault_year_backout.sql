-- Everything is loaded twice over: with all years, and `backed_out` with all but 2017.
WITH RECURSIVE loaded AS (
    FROM (SELECT *, unnest([false, true]) AS backed_out FROM in_runs)
    WHERE NOT (backed_out AND pay_year = 2017)
),
identities AS (
    SELECT
        backed_out,
        pay_year,
        user_key AS hub_user,
        account_key AS hub_account,
        billing_period_key AS hub_billing_period,
        user_key || ' ' || account_key AS link_user_account,
        if(has_pay_key, pay_pk, NULL) AS link_account_billing_payment,
        if(has_pay_key, pay_pk, NULL) AS link_account_pay,
        payment_hashdif || pay_doc_num_key || ' ' || pay_doc_type_key AS sat_payment,
        payment_hashdif || link_account_pay AS sat_pay
    FROM loaded
),
offered AS (
    SELECT backed_out, user_id, user_hashdif, pay_year, count(DISTINCT pay_date) AS days
    FROM loaded WHERE user_id IS NOT NULL GROUP BY ALL
),
newest (run, backed_out, user_id, user_hashdif, pay_year, days) AS (
    SELECT 2012, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::INTEGER, NULL::BIGINT
    UNION ALL
    SELECT * FROM (
        SELECT * REPLACE (run + 1 AS run) FROM newest
        UNION ALL
        SELECT pay_year, * FROM offered ANTI JOIN newest USING (backed_out, user_id, user_hashdif)
        WHERE pay_year = (SELECT max(run) + 1 FROM newest)
    )
    WHERE run <= 2020
    QUALIFY 1 = rank() OVER (PARTITION BY backed_out, user_id ORDER BY pay_year DESC)
),
stored (backed_out, name, year, row_count) AS (
    SELECT backed_out, name, min(pay_year), 1
    FROM (UNPIVOT identities ON COLUMNS('^(hub|link|sat)_') INTO NAME name VALUE identity)
    GROUP BY backed_out, name, identity
    UNION ALL
    SELECT backed_out, 'sat_user', pay_year, days FROM newest WHERE run = pay_year
)
SELECT
    name AS table_name,
    year::INTEGER AS load_year,
    coalesce(sum(row_count) FILTER (NOT backed_out), 0)::BIGINT AS rows_before,
    coalesce(sum(row_count) FILTER (backed_out), 0)::BIGINT AS rows_after
FROM (
    SELECT name, unnest(range(2013, 2021)) AS year
    FROM unnest([
        'hub_user', 'hub_account', 'hub_billing_period',
        'link_user_account', 'link_account_billing_payment', 'link_account_pay',
        'sat_user', 'sat_payment', 'sat_pay'
    ]) AS names (name)
)
LEFT JOIN stored USING (name, year)
GROUP BY name, year
