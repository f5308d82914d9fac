SELECT target, year, (row_number() OVER ranking)::INTEGER AS position, area_id, cost_aggregate
FROM area_monthly_costs
WHERE cost_aggregate IS NOT NULL
WINDOW ranking AS (PARTITION BY target, year ORDER BY cost_aggregate DESC, area_id)
QUALIFY position <= 5
