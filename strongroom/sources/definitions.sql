-- The terms that the .sql files beside the queries share. Those files state in DuckDB's SQL what
-- each query returns, as plainly as possible, and the tests compare the two.
WITH both_feeds AS (
    SELECT 'stg_payment' AS record_source, * FROM stg_payment
    UNION ALL BY NAME
    SELECT 'stg_payment_legacy' AS record_source, * FROM stg_payment_legacy
),
with_keys AS (
    SELECT
        *,
        user_id::VARCHAR AS user_key,
        nullif(upper(trim(account, ' ')), '') AS account_key,
        nullif(upper(trim(pay_doc_type, ' ')), '') AS pay_doc_type_key,
        pay_doc_num::VARCHAR AS pay_doc_num_key,
        nullif(upper(trim(billing_period, ' ')), '') AS billing_period_key,
        nullif(upper(trim(phone, ' ')), '') AS phone_key,
        CASE
            WHEN regexp_full_match(pay_date, ' *\d{4}-\d\d-\d\d *') AND pay_date NOT LIKE '%0000%'
            THEN try_cast(pay_date AS DATE)
        END AS effective_from,
        date_trunc('year', effective_from)::TIMESTAMP AS load_date,
        year(effective_from)::INTEGER AS pay_year
    FROM both_feeds
),
hash_parts AS (
    SELECT
        *,
        coalesce(strlen(user_key) || ':' || user_key, '-') AS of_user,
        coalesce(strlen(account_key) || ':' || account_key, '-') AS of_account,
        coalesce(strlen(pay_doc_type_key) || ':' || pay_doc_type_key, '-')
            || coalesce(strlen(pay_doc_num_key) || ':' || pay_doc_num_key, '-') AS of_document,
        coalesce(strlen(billing_period_key) || ':' || billing_period_key, '-') AS of_period,
        coalesce(strlen(phone_key) || ':' || phone_key, '-') AS of_phone,
        coalesce('10:' || effective_from, '-')
            || coalesce(strlen(sum::VARCHAR) || ':' || sum, '-') AS of_version
    FROM with_keys
),
both_staged AS (
    SELECT
        user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum,
        user_key, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key, record_source,
        md5(of_user) AS user_pk,
        md5(of_account) AS account_pk,
        md5(of_period) AS billing_period_pk,
        md5(of_document) AS payment_pk,
        md5(of_user || of_account || of_document || of_period) AS pay_pk,
        md5(of_user || of_account) AS user_account_pk,
        md5(of_phone) AS user_hashdif,
        md5(of_version) AS payment_hashdif,
        effective_from, load_date, received_at, phone_key, pay_year
    FROM hash_parts
),
both_cleaned AS (
    SELECT
        * REPLACE (
            account_key AS account,
            pay_doc_type_key AS pay_doc_type,
            billing_period_key AS billing_period,
            phone_key AS phone,
            effective_from AS pay_date
        ),
        user_key || account_key || pay_doc_type_key || pay_doc_num_key || billing_period_key
            IS NOT NULL AS has_pay_key,
        CASE
            WHEN regexp_full_match(billing_period_key, '\d{4}-(0?[1-9]|1[0-2])')
            THEN try_cast(billing_period_key || '-01' AS DATE)
        END AS billing_month,
        year(billing_month)::INTEGER AS billing_year
    FROM both_staged
),
staged AS (FROM both_staged WHERE record_source = 'stg_payment'),
cleaned AS (FROM both_cleaned WHERE record_source = 'stg_payment'),
in_runs AS (FROM cleaned WHERE pay_year BETWEEN 2013 AND 2020),
keyed AS (FROM cleaned WHERE has_pay_key AND pay_date IS NOT NULL),
last_received AS (
    FROM both_cleaned
    WHERE has_pay_key AND pay_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_source, user_id, account, pay_doc_type, pay_doc_num, billing_period
        ORDER BY received_at DESC, pay_date DESC, sum DESC NULLS LAST
    )
),
payments AS (FROM last_received WHERE record_source = 'stg_payment' AND billing_year IS NOT NULL),
versions AS (
    SELECT DISTINCT
        user_id, account, pay_doc_type, pay_doc_num, billing_period, pay_date, sum,
        pay_pk, billing_year, pay_year, load_date
    FROM in_runs
    WHERE has_pay_key
),
users AS (SELECT *, id AS user_id, year(registered_at)::INTEGER AS registration_year FROM mdm_user),
loaded_users AS (FROM users WHERE registration_year BETWEEN 2010 AND 2020),
last_changes AS (
    FROM mdm_user_change
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC)
),
current_users AS (
    SELECT *, NULL::TIMESTAMP AS changed_at FROM mdm_user ANTI JOIN last_changes ON id = user_id
    UNION ALL BY NAME
    SELECT user_id AS id, legal_type, district, billing_mode, is_vip, registered_at, changed_at
    FROM last_changes
    WHERE op <> 'D'
),
survivors AS (
    WITH RECURSIVE pointers AS (
        SELECT user_id, first(merged_into ORDER BY decided_at DESC, merged_into DESC) AS target
        FROM mdm_user_merge
        GROUP BY user_id
        HAVING target <> user_id
    ),
    walks (path, loop_start) AS (
        SELECT DISTINCT [id], NULL::INTEGER
        FROM (SELECT unnest([user_id, merged_into]) AS id FROM mdm_user_merge)
        WHERE id IS NOT NULL
        UNION ALL
        SELECT path || [target], list_position(path, target)
        FROM walks JOIN pointers ON user_id = path[-1]
        WHERE loop_start IS NULL
    )
    SELECT
        path[1] AS user_id,
        if(loop_start IS NULL, path[-1], list_min(path[loop_start:])) AS survivor_id,
        (list_position(path, survivor_id) - 1)::INTEGER AS hops,
        loop_start IS NOT NULL AS ends_in_cycle
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY path[1])
),
reported AS (FROM versions JOIN loaded_users USING (user_id) WHERE billing_year IS NOT NULL),
report AS (
    SELECT
        billing_year, legal_type, district, billing_mode, registration_year, is_vip,
        sum(sum)::DECIMAL(28, 2) AS payment_sum
    FROM reported
    GROUP BY ALL
),
unseen_members AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (is_vip, payment_sum))::VARCHAR FROM report)
    ON COLUMNS(*) INTO NAME dimension VALUE member
),
new_members AS (
    SELECT
        dimension,
        (SELECT greatest(max(id), 0) FROM report_dim_member WHERE dimension = unseen.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY member) AS id,
        member
    FROM (FROM unseen_members EXCEPT SELECT dimension, member FROM report_dim_member) AS unseen
),
member_ids AS (SELECT dimension, member, min(id) AS id FROM report_dim_member GROUP BY ALL),
user_satellite AS (
    -- Each pass is a run. It carries a user's newest stored phones on unless it stores others.
    WITH RECURSIVE offered AS (
        SELECT DISTINCT user_id, user_hashdif, pay_year FROM in_runs WHERE user_id IS NOT NULL
    ),
    newest (run, user_id, user_hashdif, pay_year) AS (
        SELECT 2012, NULL::BIGINT, NULL::VARCHAR, NULL::INTEGER
        UNION ALL
        SELECT * FROM (
            SELECT run + 1 AS run, user_id, user_hashdif, pay_year FROM newest
            UNION ALL
            SELECT pay_year, * FROM offered ANTI JOIN newest USING (user_id, user_hashdif)
            WHERE pay_year = (SELECT max(run) + 1 FROM newest)
        )
        WHERE run <= 2020
        QUALIFY 1 = rank() OVER (PARTITION BY user_id ORDER BY pay_year DESC)
    )
    SELECT DISTINCT user_id, user_pk, user_hashdif, phone, effective_from, load_date, record_source
    FROM in_runs SEMI JOIN newest USING (user_id, user_hashdif, pay_year)
),
vault_rows AS (
    WITH loaded AS (FROM both_cleaned WHERE pay_year BETWEEN 2013 AND 2020),
    identities AS (
        SELECT
            record_source,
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
    )
    SELECT record_source, unnest(['ods_payment', 'ods_payment_hashed']) AS table_name, pay_year
    FROM loaded
    UNION ALL
    SELECT record_source, table_name, min(pay_year)
    FROM (UNPIVOT identities ON COLUMNS('^(hub|link|sat)_') INTO NAME table_name VALUE identity)
    GROUP BY record_source, table_name, identity
    UNION ALL
    SELECT record_source, 'sat_user', year(load_date)::INTEGER FROM user_satellite
),
phone_batch AS (
    SELECT user_id, phone, user_hashdif, effective_from, load_date
    FROM in_runs
    WHERE user_id IS NOT NULL AND pay_year <= 2018
),
stored_within_bound AS (
    FROM sat_user_stored SEMI JOIN phone_batch USING (user_id)
    WHERE load_date <= (SELECT max(load_date) FROM phone_batch)
),
newest_within_bound AS (
    FROM stored_within_bound QUALIFY 1 = rank() OVER (PARTITION BY user_id ORDER BY load_date DESC)
),
changed_phones AS (
    FROM phone_batch AS batch
    ANTI JOIN newest_within_bound AS newest
        ON batch.user_id = newest.user_id
        AND batch.phone IS NOT DISTINCT FROM nullif(upper(trim(newest.phone, ' ')), '')
)
