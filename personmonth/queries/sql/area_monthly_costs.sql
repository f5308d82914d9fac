WITH wages AS (
    SELECT
        area_id, target, year, naics,
        sum(tot_emp) AS workers, sum(tot_emp::HUGEINT * a_mean) AS wage_bill
    FROM current_estimates JOIN occupation_code_sets USING (occ_code)
    WHERE usable
    GROUP BY area_id, target, year, naics
),
means AS (
    SELECT area_id, target, year, sum(workers)::BIGINT AS tot_emp, sum(wage_bill) / tot_emp AS wage
    FROM wages
    GROUP BY area_id, target, year
),
matches AS (
    SELECT
        area_id, target, year, workers, k.year IS NOT NULL AS costed,
        wage_bill * l_w * (1 + gos_coe + enepsi_coe + if(top_coe < 0, 0, top_coe)) AS cost
    FROM wages
    JOIN compensation_factors USING (year, naics)
    LEFT JOIN klems_ratios k USING (year, naics)
),
by_industry AS (
    SELECT
        area_id, target, year,
        if(count(cost) = count(*) FILTER (costed), sum(cost) / sum(workers) / 12, NULL) AS monthly
    FROM matches
    GROUP BY area_id, target, year
    HAVING bool_or(costed)
)
SELECT
    area_id,
    target,
    year,
    tot_emp,
    round_even(wage * multiplier * markup / 12, 0)::BIGINT AS cost_aggregate,
    round_even(monthly, 0)::BIGINT AS cost_by_industry
FROM means JOIN by_industry USING (area_id, target, year) JOIN yearly_factors USING (year)
