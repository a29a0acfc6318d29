WITH cells AS (
    SELECT 'stg_payment' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM stg_payment) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_payment_legacy', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM stg_payment_legacy) ON COLUMNS(*))
    UNION ALL
    SELECT 'mdm_user', * FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM mdm_user) ON COLUMNS(*))
),
counted AS (
    SELECT table_name, name AS column_name, value[1] AS text, count(*) AS n FROM cells GROUP BY ALL
),
declared AS (
    SELECT 'stg_payment' AS table_name, * FROM (DESCRIBE stg_payment)
    UNION ALL SELECT 'stg_payment_legacy', * FROM (DESCRIBE stg_payment_legacy)
    UNION ALL SELECT 'mdm_user', * FROM (DESCRIBE mdm_user)
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    count(text) AS distinct_count,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
    if(column_type = 'VARCHAR', coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0), NULL)::BIGINT
        AS blank_count,
    if(column_type = 'VARCHAR', max(length(text)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
