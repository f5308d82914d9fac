SELECT year, salary_to_total_compensation
FROM all_benefits_multipliers
WHERE worker_group = '0000120000D'
