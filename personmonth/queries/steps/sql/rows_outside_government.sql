SELECT row_id, naics FROM survey_rows WHERE naics IS DISTINCT FROM '99'
