SELECT * FROM survey_panel
