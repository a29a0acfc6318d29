SELECT * FROM new_members UNION ALL BY NAME SELECT * FROM report_dim_member
