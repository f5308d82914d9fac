SELECT
    year,
    naics,
    count(*) AS n_rows,
    count(*) - count(tot_emp) AS n_no_employment,
    count(*) - count(a_mean) AS n_no_wage,
    coalesce(sum(tot_emp) FILTER (a_mean IS NOT NULL), 0)::BIGINT AS kept_employment,
    coalesce(sum(tot_emp) FILTER (a_mean IS NULL), 0)::BIGINT AS lost_employment
FROM survey_panel
GROUP BY year, naics
