SELECT target, occ_code, count(year) AS n_rows
FROM occupation_code_sets LEFT JOIN survey_panel USING (occ_code)
WHERE target = '15-1256'
GROUP BY target, occ_code
