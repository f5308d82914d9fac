SELECT * FROM compensation_factors ORDER BY ALL NULLS LAST
