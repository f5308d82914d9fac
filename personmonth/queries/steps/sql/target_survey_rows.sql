SELECT *
FROM survey_panel
WHERE occ_code IN (SELECT occ_code FROM occupation_code_sets WHERE target = '15-1256')
