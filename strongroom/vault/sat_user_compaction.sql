WITH placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY user_id
            ORDER BY load_date NULLS LAST, effective_from NULLS LAST, phone NULLS LAST
        ) AS place
    FROM (SELECT * REPLACE (nullif(upper(trim(phone, ' ')), '') AS phone) FROM sat_user_stored)
),
stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, phone ORDER BY place) AS stretch
    FROM placed
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY min(place))::INTEGER AS version_no,
    phone,
    first(effective_from ORDER BY place) AS effective_from,
    first(load_date ORDER BY place) AS load_date,
    count(*) AS rows_folded
FROM stretches
GROUP BY user_id, phone, stretch
