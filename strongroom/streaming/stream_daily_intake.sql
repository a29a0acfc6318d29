SELECT
    received_at::DATE AS received_date,
    pay_doc_type,
    count(*) AS row_count,
    coalesce(sum(sum), 0)::DECIMAL(28, 2) AS payment_sum,
    count(*) FILTER (pay_date IS NULL) AS undated_rows,
    count(*) FILTER (received_at::DATE - pay_date > 30) AS late_rows
FROM cleaned
GROUP BY ALL
