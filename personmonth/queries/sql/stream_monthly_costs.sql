SELECT * FROM all_occupation_costs
