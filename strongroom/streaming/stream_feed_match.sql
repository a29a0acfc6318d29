SELECT DISTINCT
    legacy.pay_doc_type,
    legacy.pay_doc_num,
    legacy.received_at AS legacy_received_at,
    CASE
        WHEN newer.received_at <= legacy.received_at + INTERVAL 168 HOURS THEN newer.received_at
    END AS main_received_at
FROM (FROM both_cleaned WHERE record_source = 'stg_payment_legacy') AS legacy
ASOF LEFT JOIN cleaned AS newer
    ON newer.pay_doc_type = legacy.pay_doc_type
    AND newer.pay_doc_num = legacy.pay_doc_num
    AND legacy.received_at - INTERVAL 168 HOURS <= newer.received_at
WHERE legacy.pay_doc_type IS NOT NULL AND legacy.pay_doc_num IS NOT NULL
