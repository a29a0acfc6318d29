SELECT
    coalesce(y.id, -1) AS billing_year_id,
    coalesce(l.id, -1) AS legal_type_id,
    coalesce(d.id, -1) AS district_id,
    coalesce(m.id, -1) AS billing_mode_id,
    coalesce(r.id, -1) AS registration_year_id,
    is_vip,
    sum(sum)::DECIMAL(28, 2) AS payment_sum
FROM versions
LEFT JOIN loaded_users USING (user_id)
LEFT JOIN member_ids AS y ON y.dimension = 'billing_year' AND y.member = billing_year::VARCHAR
LEFT JOIN member_ids AS l ON l.dimension = 'legal_type' AND l.member = legal_type
LEFT JOIN member_ids AS d ON d.dimension = 'district' AND d.member = district
LEFT JOIN member_ids AS m ON m.dimension = 'billing_mode' AND m.member = billing_mode
LEFT JOIN member_ids AS r
    ON r.dimension = 'registration_year' AND r.member = registration_year::VARCHAR
WHERE billing_year IS NOT NULL
GROUP BY ALL
