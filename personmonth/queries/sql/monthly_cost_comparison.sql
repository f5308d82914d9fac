SELECT year, cost_aggregate, cost_by_industry FROM all_occupation_costs WHERE target = '15-1256'
