SELECT *, md5(strlen(id::VARCHAR) || ':' || id) AS user_pk, TIMESTAMP '2020-01-01' AS load_dt
FROM mdm_user
WHERE year(registered_at) = 2020
