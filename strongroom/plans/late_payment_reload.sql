WITH deliveries AS (SELECT *, year(received_at) <= pay_year AS in_time FROM in_runs),
late_links AS (
    SELECT min(pay_year) AS pay_year
    FROM deliveries
    WHERE has_pay_key
    GROUP BY pay_pk
    HAVING NOT bool_or(in_time)
),
late_versions AS (
    SELECT pay_year, sum
    FROM deliveries
    WHERE has_pay_key
    GROUP BY pay_pk, pay_year, pay_date, sum
    HAVING NOT bool_or(in_time)
)
SELECT
    year::INTEGER AS load_year,
    (SELECT count(*) FROM deliveries WHERE pay_year = year AND in_time) AS ods_rows_before,
    (SELECT count(*) FROM deliveries WHERE pay_year = year) AS ods_rows_after,
    (SELECT count(*) FROM late_links WHERE pay_year = year) AS links_added,
    (SELECT count(*) FROM late_versions WHERE pay_year = year) AS versions_added,
    coalesce((SELECT sum(sum) FROM late_versions WHERE pay_year = year), 0)::DECIMAL(28, 2)
        AS sum_added
FROM range(2013, 2021) AS runs (year)
