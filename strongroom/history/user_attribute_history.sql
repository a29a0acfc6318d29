WITH timeline AS (
    SELECT *, 'I' AS op FROM users
    UNION ALL BY NAME
    SELECT *
    FROM mdm_user_change
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC)
),
turns AS (
    SELECT *, if(op = 'D', NULL, (legal_type, district, billing_mode, is_vip)) AS state
    FROM timeline
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
),
spans AS (
    SELECT
        *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version_no,
    legal_type, district, billing_mode, is_vip, changed_at AS valid_from, valid_to
FROM spans
WHERE op <> 'D'
