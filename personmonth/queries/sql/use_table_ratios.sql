SELECT year, ti_coe, gos_coe, top_coe FROM all_industry_use_ratios WHERE naics = '5415'
