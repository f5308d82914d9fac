SELECT
    row_id, released_at, area_id, year, naics, own_code, occ_code, occ_title, tot_emp, a_mean,
    mean_prse
FROM checked_survey_rows
WHERE reason IS NULL
