SELECT year, naics, 1 + gos_coe + ii_coe + if(top_coe < 0, 0, top_coe) AS markup FROM klems_ratios
