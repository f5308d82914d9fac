SELECT * FROM survey_panel WHERE occ_code = '15-1256'
