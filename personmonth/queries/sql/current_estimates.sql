SELECT
    row_id, area_id, year, naics, own_code, occ_code, released_at, tot_emp, a_mean, mean_prse,
    (tot_emp > 0 AND a_mean > 0 AND naics <> '99' AND occ_code NOT LIKE '%0000') IS TRUE AS usable
FROM survey_clean_rows
QUALIFY row_number() OVER (
    PARTITION BY area_id, year, naics, own_code, occ_code ORDER BY released_at DESC, row_id DESC
) = 1
