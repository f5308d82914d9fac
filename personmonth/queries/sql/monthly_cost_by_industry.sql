WITH matches AS (
    SELECT
        target, year, tot_emp, k.year IS NOT NULL AS costed,
        tot_emp * a_mean * l_w * (1 + gos_coe + enepsi_coe + if(top_coe < 0, 0, top_coe)) AS cost
    FROM occupation_wages
    JOIN compensation_factors USING (year, naics)
    LEFT JOIN klems_ratios k USING (year, naics)
)
SELECT
    target,
    year,
    sum(tot_emp)::BIGINT AS employment,
    CASE
        WHEN count(cost) = count(*) FILTER (costed) THEN sum(cost) / nullif(sum(tot_emp), 0) / 12
    END AS cost_by_industry
FROM matches
GROUP BY target, year
HAVING bool_or(costed)
