WITH sightings (user_id, stamp, source) AS (
    SELECT user_id, date_trunc('year', registered_at)::TIMESTAMP, 'mdm_user' FROM loaded_users
    UNION
    SELECT user_id, load_date, record_source
    FROM with_keys
    WHERE user_id IS NOT NULL AND pay_year BETWEEN 2013 AND 2020
)
SELECT
    user_id,
    md5(strlen(user_id::VARCHAR) || ':' || user_id) AS user_pk,
    min(stamp) AS load_date,
    max(stamp) AS last_seen,
    first(source ORDER BY stamp, source) AS record_source,
    count(DISTINCT source)::INTEGER AS source_count
FROM sightings
GROUP BY user_id
