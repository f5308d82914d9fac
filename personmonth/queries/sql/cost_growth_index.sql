WITH series AS (
    SELECT target, 'aggregate' AS method, year, cost_aggregate AS cost
    FROM all_occupation_costs
    WHERE cost_aggregate > 0
    UNION ALL
    SELECT target, 'by_industry', year, cost_by_industry
    FROM all_occupation_costs
    WHERE cost_by_industry > 0
)
SELECT
    n.*,
    100 * n.cost / arg_min(n.cost, n.year) OVER (PARTITION BY n.target, n.method) AS cost_index,
    n.cost / o.cost AS yearly_ratio
FROM series n LEFT JOIN series o ON (n.target, n.method, n.year) = (o.target, o.method, o.year + 1)
