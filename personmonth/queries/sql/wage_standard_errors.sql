SELECT
    year,
    occ_code,
    count(*) AS n_estimates,
    weighted_avg(e.a_mean::DOUBLE, tot_emp) AS a_mean,
    sqrt(sum((tot_emp::DOUBLE * e.a_mean * mean_prse / 100) ** 2)) / sum(tot_emp) AS standard_error
FROM current_estimates e
WHERE usable AND isfinite(mean_prse) AND mean_prse >= 0
GROUP BY year, occ_code
