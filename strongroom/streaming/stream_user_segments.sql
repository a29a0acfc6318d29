SELECT legal_type, district, billing_mode, count(*) AS users, count(*) FILTER (is_vip) AS vip_users
FROM current_users
GROUP BY ALL
