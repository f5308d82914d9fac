WITH matches AS (
    SELECT target, year, tot_emp * a_mean / 12 AS pay,
        nullif(sum(tot_emp) OVER (PARTITION BY target, year), 0) AS workers,
        salary_to_total_compensation AS benefits, ti_coe, u.gos_coe, u.top_coe,
        l_w, enepsi_coe, k.gos_coe AS own_gos, greatest(k.top_coe, 0) AS own_top
    FROM occupation_wages
    JOIN compensation_factors USING (year, naics) JOIN klems_ratios k USING (year, naics)
    JOIN benefits_multiplier USING (year) JOIN use_table_ratios u USING (year)
)
SELECT target, year, cost_aggregate,
    sum(pay * benefits * (1 + ti_coe + gos_coe + top_coe) / workers) AS after_coverage,
    sum(pay * l_w * (1 + ti_coe + gos_coe + top_coe) / workers) AS after_benefits,
    sum(pay * l_w * (1 + ti_coe + own_gos + top_coe) / workers) AS after_surplus,
    sum(pay * l_w * (1 + ti_coe + own_gos + own_top) / workers) AS after_taxes,
    sum(pay * l_w * (1 + enepsi_coe + own_gos + own_top) / workers) AS after_inputs,
    cost_by_industry
FROM matches
JOIN monthly_cost_aggregate USING (target, year) JOIN monthly_cost_by_industry USING (target, year)
WHERE cost_aggregate IS NOT NULL AND cost_by_industry IS NOT NULL
GROUP BY ALL
