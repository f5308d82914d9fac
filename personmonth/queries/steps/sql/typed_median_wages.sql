SELECT row_id, occ_code, TRY_CAST(number AS BIGINT) AS a_median
FROM (SELECT row_id, occ_code, a_median.number FROM survey_rows)
WHERE occ_code IS NOT NULL AND a_median IS NOT DISTINCT FROM number
