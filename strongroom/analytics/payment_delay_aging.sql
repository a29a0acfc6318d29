WITH buckets AS (
    SELECT
        billing_year,
        billing_mode,
        CASE
            WHEN delay > 90 THEN 'over_90'
            WHEN delay > 60 THEN '61-90'
            WHEN delay > 30 THEN '31-60'
            WHEN delay > 0 THEN '1-30'
            ELSE 'on_time'
        END AS bucket,
        count(*) AS payments,
        sum(sum)::DECIMAL(28, 2) AS payment_sum
    FROM (SELECT *, pay_date - last_day(billing_month) AS delay FROM payments WHERE sum > 0)
    LEFT JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT *, payment_sum / sum(payment_sum) OVER (PARTITION BY billing_year, billing_mode) AS share
FROM buckets
