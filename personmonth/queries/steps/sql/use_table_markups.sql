SELECT year, naics, 1 + ti_coe + gos_coe + if(top_coe < 0, 0, top_coe) AS markup
FROM all_industry_use_ratios
