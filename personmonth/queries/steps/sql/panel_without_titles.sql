SELECT * EXCLUDE (occ_title) FROM survey_panel
