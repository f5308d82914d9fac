SELECT * FROM compensation_factors
