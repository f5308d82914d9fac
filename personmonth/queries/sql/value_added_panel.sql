WITH last_sheets AS (
    SELECT *
    FROM account_values
    QUALIFY sheet_index = max(sheet_index) OVER (PARTITION BY book_id, measure)
)
SELECT
    book_id,
    row_no,
    year,
    industry,
    max(value) FILTER (measure = 'Wages and salaries') AS wages,
    max(value) FILTER (measure = 'Compensation of employees') AS compensation,
    max(value) FILTER (measure = 'Value Added') AS value_added,
    max(value) FILTER (measure = 'Gross operating surplus') AS surplus,
    max(value) FILTER (measure = 'Taxes on production and imports, less subsidies') AS taxes
FROM industry_year_grid LEFT JOIN last_sheets USING (book_id, row_no, year, industry)
GROUP BY book_id, row_no, year, industry
