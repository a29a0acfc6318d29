SELECT
    pay_year,
    year(received_at)::INTEGER AS received_year,
    count(*) AS row_count,
    sum(sum)::DECIMAL(28, 2) AS payment_sum,
    list_sort(list(received_at::DATE - pay_date))[(count(*) + 1) // 2]::INTEGER AS median_delay,
    max(received_at::DATE - pay_date)::INTEGER AS max_delay,
    received_year > pay_year AS missed_run
FROM cleaned
WHERE pay_date IS NOT NULL
GROUP BY pay_year, received_year
