SELECT
    hub,
    business_key,
    md5(strlen(business_key) || ':' || business_key) AS hash_key,
    min(load_date) AS load_date,
    record_source
FROM (
    UNPIVOT (
        SELECT user_key AS user, account, billing_period, load_date, record_source FROM in_runs
    )
    ON user, account, billing_period INTO NAME hub VALUE business_key
)
GROUP BY ALL
