SELECT
    area_id,
    year,
    naics,
    occ_code,
    max(if(own_code = 'P', tot_emp, 0)) AS owner_p,
    max(if(own_code = 'N', tot_emp, 0)) AS owner_n,
    max(if(own_code = 'L', tot_emp, 0)) AS owner_l,
    max(if(own_code = 'S', tot_emp, 0)) AS owner_s
FROM current_estimates
WHERE usable
GROUP BY area_id, year, naics, occ_code
