SELECT year, naics, if(top_coe < 0, 0, top_coe) AS top_coe FROM klems_ratios
