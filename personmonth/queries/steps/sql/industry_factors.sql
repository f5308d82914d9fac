SELECT * FROM compensation_factors JOIN klems_ratios USING (year, naics)
