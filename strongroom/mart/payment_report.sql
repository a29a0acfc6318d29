SELECT * FROM report ORDER BY ALL NULLS LAST
