WITH deliveries AS (FROM keyed WHERE billing_year IS NOT NULL),
year_ends AS (
    SELECT DISTINCT billing_year, year(received_at)::INTEGER AS received_year FROM deliveries
),
known AS (
    SELECT
        billing_year,
        received_year,
        year(min(received_at)) = received_year AS is_new,
        coalesce(first(sum ORDER BY received_at DESC, pay_date DESC, sum DESC), 0) AS amount
    FROM year_ends JOIN deliveries USING (billing_year)
    WHERE year(received_at) <= received_year
    GROUP BY billing_year, received_year, pay_pk
),
totals AS (
    SELECT
        billing_year,
        received_year,
        count(*) FILTER (is_new) AS new_payments,
        sum(if(is_new, amount, 0))::DECIMAL(28, 2) AS new_sum,
        sum(amount)::DECIMAL(28, 2) AS known_sum
    FROM known
    GROUP BY ALL
)
SELECT
    * EXCLUDE (known_sum),
    (known_sum - lag(known_sum, 1, 0) OVER by_year - new_sum)::DECIMAL(28, 2) AS corrected_sum,
    known_sum
FROM totals
WINDOW by_year AS (PARTITION BY billing_year ORDER BY received_year)
