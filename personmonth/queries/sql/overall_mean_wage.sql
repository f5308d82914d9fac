SELECT
    count(*) AS n_rows,
    count(tot_emp::HUGEINT * a_mean) AS n_complete,
    sum(tot_emp::HUGEINT * a_mean) / nullif(sum(tot_emp) FILTER (a_mean IS NOT NULL), 0)
        AS mean_complete,
    CASE WHEN n_rows = n_complete THEN mean_complete END AS mean_strict
FROM survey_panel
WHERE occ_code = '15-1256'
