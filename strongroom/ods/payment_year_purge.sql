SELECT pay_year, count(*) AS row_count, sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM cleaned
WHERE pay_year IS DISTINCT FROM 2013
GROUP BY ALL
