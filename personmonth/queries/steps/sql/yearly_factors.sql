SELECT year, salary_to_total_compensation AS multiplier, 1 + ti_coe + gos_coe + top_coe AS markup
FROM benefits_multiplier JOIN use_table_ratios USING (year)
