WITH first_releases AS (
    SELECT year, occ_code, occ_title, naics, tot_emp, a_mean,
        min(DATE '1970-01-01' + floor(epoch(released_at) / 86400)::INT) AS first_day
    FROM survey_clean_rows
    WHERE naics <> '99' AND tot_emp IS NOT NULL AND a_mean IS NOT NULL
    GROUP BY ALL
), released AS (
    SELECT * FROM first_releases JOIN occupation_code_sets USING (occ_code)
), wages_by_day AS (
    SELECT target, year, release_day, naics, sum(r.tot_emp) AS tot_emp,
        sum(r.tot_emp::HUGEINT * r.a_mean) / nullif(sum(r.tot_emp), 0) AS a_mean
    FROM (SELECT DISTINCT target, year, first_day AS release_day FROM released)
    JOIN released r USING (target, year)
    WHERE first_day <= release_day
    GROUP BY target, year, release_day, naics
), means AS (
    SELECT target, year, release_day,
        if(count(a_mean) = count(*), sum(tot_emp * a_mean) / nullif(sum(tot_emp), 0), NULL) AS wage
    FROM wages_by_day
    GROUP BY ALL
), matches AS (
    SELECT target, year, release_day, tot_emp, k.year IS NOT NULL AS costed,
        tot_emp * a_mean * l_w * (1 + gos_coe + enepsi_coe + if(top_coe < 0, 0, top_coe)) AS cost
    FROM wages_by_day
    JOIN compensation_factors USING (year, naics)
    LEFT JOIN klems_ratios k USING (year, naics)
), per_worker AS (
    SELECT target, year, release_day,
        if(count(cost) = count_if(costed), sum(cost) / nullif(sum(tot_emp), 0), NULL) AS yearly_cost
    FROM matches
    GROUP BY ALL
    HAVING bool_or(costed)
), changes AS (
    SELECT target, year, release_day,
        round_even(wage * salary_to_total_compensation * (1 + ti_coe + gos_coe + top_coe) / 12, 0)
            ::BIGINT AS cost_aggregate,
        round_even(yearly_cost / 12, 0)::BIGINT AS cost_by_industry
    FROM means JOIN per_worker USING (target, year, release_day)
    JOIN benefits_multiplier USING (year) JOIN use_table_ratios USING (year)
    QUALIFY [cost_aggregate, cost_by_industry] IS DISTINCT FROM
        lag([cost_aggregate, cost_by_industry])
            OVER (PARTITION BY target, year ORDER BY release_day)
)
SELECT target, year, release_day,
    (row_number() OVER (PARTITION BY target, year ORDER BY release_day))::INT AS version,
    cost_aggregate, cost_by_industry
FROM changes
