SELECT
    year,
    occ_code,
    sum(tot_emp)::BIGINT AS known_emp,
    CASE WHEN count(tot_emp) = count(*) THEN known_emp END AS total_emp
FROM survey_panel
GROUP BY year, occ_code
