WITH alternatives AS (
    SELECT
        target,
        year,
        mean_wage * salary_to_total_compensation * (1 + ti_coe + gos_coe + top_coe) / 12 AS cost
    FROM monthly_cost_aggregate
    JOIN benefits_multiplier USING (year)
    JOIN all_industry_use_ratios USING (year)
    WHERE cost_aggregate IS NOT NULL
)
SELECT
    target,
    year,
    count(cost) AS n_benchmarks,
    min(cost) AS min_cost,
    median(cost) AS median_cost,
    max(cost) AS max_cost
FROM alternatives
GROUP BY target, year
