SELECT year, occ_code, naics, replace(format('${:,}', a_mean), '$-', '-$') AS wage, a_mean
FROM survey_panel
