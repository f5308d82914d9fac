SELECT DISTINCT occ_code, occ_title FROM survey_rows
