SELECT
    target,
    year,
    naics,
    sum(p.tot_emp)::BIGINT AS tot_emp,
    sum(p.tot_emp::HUGEINT * p.a_mean) / nullif(sum(p.tot_emp), 0) AS a_mean
FROM survey_panel p JOIN occupation_code_sets USING (occ_code)
WHERE p.tot_emp IS NOT NULL AND p.a_mean IS NOT NULL
GROUP BY target, year, naics
