WITH fields AS (
    SELECT *, [nullif(trim(part, ' '), '') FOR part IN string_split(line, ';')] AS field
    FROM payment_file_line
    WHERE line_no <> 1
),
judged AS (
    SELECT
        *,
        CASE
            WHEN len(field) <> 8 THEN 'bad_shape'
            WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}')
                OR NOT regexp_full_match(field[3], '[0-9]{1,18}')
                OR NOT regexp_full_match(field[8], '-?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN 'bad_number'
            WHEN regexp_full_match(field[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND year(try_cast(field[7] AS DATE)) > 0
                THEN 'ok'
            ELSE 'bad_date'
        END AS status,
        if(status = 'ok', field, NULL) AS good
    FROM fields
)
SELECT
    file_name, line_no, status,
    good[1]::BIGINT AS user_id,
    good[2] AS pay_doc_type,
    good[3]::BIGINT AS pay_doc_num,
    good[4] AS account,
    good[5] AS phone,
    good[6] AS billing_period,
    good[7]::DATE AS pay_date,
    good[8]::DECIMAL(18, 2) AS sum
FROM judged
