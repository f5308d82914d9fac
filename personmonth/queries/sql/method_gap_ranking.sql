SELECT
    year,
    (row_number() OVER (PARTITION BY year ORDER BY abs(gap) DESC, target))::INTEGER AS position,
    * EXCLUDE (year)
FROM (SELECT *, cost_by_industry - cost_aggregate AS gap FROM all_occupation_costs)
WHERE gap IS NOT NULL
QUALIFY position <= 10
