WITH means AS (
    SELECT
        target,
        year,
        CASE
            WHEN count(a_mean) = count(*) THEN sum(tot_emp * a_mean) / nullif(sum(tot_emp), 0)
        END AS mean_wage
    FROM occupation_wages
    GROUP BY target, year
)
SELECT
    target,
    year,
    mean_wage,
    mean_wage * salary_to_total_compensation * (1 + ti_coe + gos_coe + top_coe) / 12
        AS cost_aggregate
FROM means JOIN benefits_multiplier USING (year) JOIN use_table_ratios USING (year)
