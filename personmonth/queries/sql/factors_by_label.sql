-- The compensation factor of each complete row of a label's latest workbook.
SELECT year, industry, compensation / nullif(wages, 0) AS l_w
FROM value_added_panel
QUALIFY book_id = max(book_id) OVER (PARTITION BY industry)
    AND wages + compensation + value_added + surplus + taxes IS NOT NULL
