SELECT DISTINCT year, occ_code, occ_title, naics, tot_emp, a_mean
FROM survey_clean_rows
WHERE naics <> '99'
