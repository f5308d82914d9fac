-- The labels of the four totals of a buyer's column.
SELECT unnest([
    'Total Intermediate',
    'Compensation of employees',
    'Gross operating surplus',
    'Other taxes on production'
]) AS label
