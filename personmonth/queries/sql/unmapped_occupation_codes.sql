SELECT
    occ_code,
    count(*) AS n_rows,
    min(year) AS first_year,
    max(year) AS last_year,
    coalesce(sum(tot_emp), 0)::BIGINT AS tot_emp
FROM survey_panel ANTI JOIN occupation_code_sets USING (occ_code)
GROUP BY occ_code
