SELECT row_id, path, reason FROM checked_survey_rows WHERE reason IS NOT NULL
