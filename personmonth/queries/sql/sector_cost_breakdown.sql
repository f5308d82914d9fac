SELECT
    target,
    year,
    naics,
    tot_emp * a_mean AS wage_bill,
    wage_bill * l_w AS compensation,
    compensation * gos_coe AS surplus,
    compensation * if(top_coe < 0, 0, top_coe) AS taxes,
    compensation * enepsi_coe AS inputs,
    compensation + surplus + taxes + inputs AS total_cost
FROM occupation_wages
JOIN compensation_factors USING (year, naics)
JOIN klems_ratios USING (year, naics)
