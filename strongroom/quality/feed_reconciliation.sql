SELECT
    billing_period,
    CASE
        WHEN newer.pay_date IS NULL THEN 'legacy_only'
        WHEN older.pay_date IS NULL THEN 'main_only'
        WHEN older.pay_date = newer.pay_date AND older.sum IS NOT DISTINCT FROM newer.sum
        THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS payments,
    coalesce(sum(older.sum), 0)::DECIMAL(28, 2) AS legacy_sum,
    coalesce(sum(newer.sum), 0)::DECIMAL(28, 2) AS main_sum
FROM (FROM last_received WHERE record_source = 'stg_payment_legacy') AS older
FULL JOIN (FROM last_received WHERE record_source = 'stg_payment') AS newer
    USING (user_id, account, pay_doc_type, pay_doc_num, billing_period)
GROUP BY ALL
