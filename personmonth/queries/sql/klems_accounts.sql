SELECT
    year,
    naics,
    sum(if(label = 'Compensation of employees', value, 0)) AS compensation,
    sum(if(label = 'Energy inputs', value, 0)) AS energy,
    sum(if(label = 'Gross operating surplus', value, 0)) AS surplus,
    sum(if(label = 'Intermediate inputs', value, 0)) AS intermediate,
    sum(if(label = 'Materials inputs', value, 0)) AS materials,
    sum(if(label = 'Purchased-services inputs', value, 0)) AS services,
    sum(if(label = 'Taxes on production and imports less subsidies', value, 0)) AS taxes,
    sum(if(label = 'Value added', value, 0)) AS value_added
FROM current_klems_records
GROUP BY year, naics
