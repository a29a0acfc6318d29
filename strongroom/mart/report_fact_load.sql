SELECT
    y.id AS billing_year_id,
    l.id AS legal_type_id,
    d.id AS district_id,
    m.id AS billing_mode_id,
    r.id AS registration_year_id,
    is_vip,
    payment_sum
FROM report
JOIN member_ids AS y ON y.dimension = 'billing_year' AND y.member = billing_year::VARCHAR
JOIN member_ids AS l ON l.dimension = 'legal_type' AND l.member = legal_type
JOIN member_ids AS d ON d.dimension = 'district' AND d.member = district
JOIN member_ids AS m ON m.dimension = 'billing_mode' AND m.member = billing_mode
JOIN member_ids AS r ON r.dimension = 'registration_year' AND r.member = registration_year::VARCHAR
