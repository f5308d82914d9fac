SELECT
    row_number() OVER (
        ORDER BY year, occ_code, occ_title, naics, tot_emp NULLS LAST, a_mean NULLS LAST
    ) AS position,
    *
FROM survey_panel
