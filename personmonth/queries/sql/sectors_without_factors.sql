SELECT year, naics FROM occupation_wages
EXCEPT
SELECT year, naics FROM compensation_factors
