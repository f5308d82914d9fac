SELECT * FROM all_benefits_multipliers
