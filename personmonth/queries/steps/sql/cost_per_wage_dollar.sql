WITH matches AS (
    SELECT
        year, naics, k.year AS costed,
        l_w * (1 + gos_coe + enepsi_coe + if(top_coe < 0, 0, top_coe)) AS cost
    FROM compensation_factors LEFT JOIN klems_ratios k USING (year, naics)
)
SELECT
    year,
    naics,
    count(*) AS n_matches,
    count(costed) AS n_costed,
    CASE WHEN count(cost) = n_costed THEN sum(cost) END AS cost_per_wage
FROM matches
GROUP BY year, naics
