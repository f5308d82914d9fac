SELECT
    path,
    status = 'selected' AS is_survey_file,
    contains(string_split(path, '/')[-1], '$') AS is_lock_file,
    ends_with(path, '.xls') AS is_legacy_format
FROM survey_file_selection
