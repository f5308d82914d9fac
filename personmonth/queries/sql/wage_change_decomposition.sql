WITH positive AS (SELECT * FROM occupation_wages WHERE tot_emp > 0 AND a_mean > 0)
SELECT
    n.target,
    n.year,
    count(*) AS n_sectors,
    weighted_avg(n.a_mean, n.tot_emp) / weighted_avg(o.a_mean, o.tot_emp) AS total_ratio,
    weighted_avg(n.a_mean, o.tot_emp) / weighted_avg(o.a_mean, o.tot_emp) AS pay_ratio,
    total_ratio / pay_ratio AS mix_ratio
FROM positive n JOIN positive o ON (n.target, n.naics, n.year) = (o.target, o.naics, o.year + 1)
GROUP BY n.target, n.year
