SELECT
    * EXCLUDE (user_id, registration_year),
    md5(strlen(id::VARCHAR) || ':' || id) AS user_pk,
    date_trunc('year', registered_at)::TIMESTAMP AS load_dt
FROM loaded_users
