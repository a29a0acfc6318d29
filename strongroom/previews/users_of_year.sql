SELECT * FROM mdm_user WHERE year(registered_at) = 2020
