-- The labels of the eight cost components.
SELECT unnest([
    'Compensation of employees',
    'Energy inputs',
    'Gross operating surplus',
    'Intermediate inputs',
    'Materials inputs',
    'Purchased-services inputs',
    'Taxes on production and imports less subsidies',
    'Value added'
]) AS label
