WITH members AS (FROM member_ids UNION ALL BY NAME FROM new_members)
SELECT
    y.id AS billing_year_id,
    l.id AS legal_type_id,
    d.id AS district_id,
    m.id AS billing_mode_id,
    r.id AS registration_year_id,
    is_vip,
    payment_sum
FROM report
JOIN members AS y ON y.dimension = 'billing_year' AND y.member = billing_year::VARCHAR
JOIN members AS l ON l.dimension = 'legal_type' AND l.member = legal_type
JOIN members AS d ON d.dimension = 'district' AND d.member = district
JOIN members AS m ON m.dimension = 'billing_mode' AND m.member = billing_mode
JOIN members AS r ON r.dimension = 'registration_year' AND r.member = registration_year::VARCHAR
