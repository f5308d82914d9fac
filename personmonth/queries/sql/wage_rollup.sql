SELECT
    year,
    naics,
    major_group,
    sum(e.tot_emp)::BIGINT AS tot_emp,
    weighted_avg(e.a_mean::DOUBLE, e.tot_emp) AS a_mean
FROM (SELECT *, occ_code[1:2] AS major_group FROM current_estimates WHERE usable) e
GROUP BY year, CUBE (naics, major_group)
