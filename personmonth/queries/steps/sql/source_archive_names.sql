SELECT path, printf('oews_%02d.zip', year % 100) AS archive_name
FROM survey_file_selection
WHERE status = 'selected'
