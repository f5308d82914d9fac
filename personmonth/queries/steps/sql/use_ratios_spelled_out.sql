SELECT * RENAME (ti_coe AS inputs_per_pay, gos_coe AS surplus_per_pay, top_coe AS taxes_per_pay)
FROM all_industry_use_ratios
