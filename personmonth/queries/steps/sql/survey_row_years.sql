SELECT row_id, year FROM survey_rows JOIN survey_file_selection USING (path)
