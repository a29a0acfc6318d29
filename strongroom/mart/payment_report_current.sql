WITH winners AS (
    SELECT pay_pk, first((pay_date, sum) ORDER BY received_at DESC, pay_date DESC, sum DESC) AS won
    FROM in_runs
    GROUP BY pay_pk
),
judged AS (
    SELECT *, won IS NOT DISTINCT FROM (pay_date, sum) AS is_current
    FROM reported JOIN winners USING (pay_pk)
)
SELECT
    billing_year, legal_type, district, billing_mode, registration_year, is_vip,
    count(*) FILTER (is_current) AS payments,
    (sum(sum) FILTER (is_current))::DECIMAL(28, 2) AS payment_sum,
    coalesce(sum(sum) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS superseded_sum
FROM judged
GROUP BY ALL
