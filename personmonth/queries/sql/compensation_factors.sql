SELECT year, survey_naics AS naics, l_w
FROM factors_by_label
JOIN industry_code_map USING (industry)
JOIN survey_sector_codes USING (naics)
