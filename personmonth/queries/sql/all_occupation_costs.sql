SELECT
    target,
    year,
    round_even(a.cost_aggregate, 0)::BIGINT AS cost_aggregate,
    round_even(i.cost_by_industry, 0)::BIGINT AS cost_by_industry
FROM monthly_cost_aggregate a JOIN monthly_cost_by_industry i USING (target, year)
