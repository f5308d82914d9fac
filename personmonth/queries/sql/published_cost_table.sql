SELECT
    target,
    year,
    replace(format('${:,}', cost_aggregate), '$-', '-$') AS aggregate_text,
    replace(format('${:,}', cost_by_industry), '$-', '-$') AS by_industry_text,
    cost_aggregate,
    cost_by_industry
FROM all_occupation_costs
