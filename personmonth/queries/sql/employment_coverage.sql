WITH sectors AS (
    SELECT
        target, year, tot_emp,
        (year, naics) IN (SELECT (year, naics) FROM compensation_factors) AS has_factor,
        (year, naics) IN (SELECT (year, naics) FROM klems_ratios) AS has_ratios
    FROM occupation_wages
)
SELECT
    target,
    year,
    sum(tot_emp)::BIGINT AS total_emp,
    sum(if(NOT has_factor, tot_emp, 0))::BIGINT AS dropped_emp,
    sum(if(has_factor AND NOT has_ratios, tot_emp, 0))::BIGINT AS uncosted_emp,
    sum(if(has_factor AND has_ratios, tot_emp, 0))::BIGINT AS costed_emp,
    costed_emp / nullif(total_emp, 0) AS costed_share
FROM sectors
GROUP BY target, year
