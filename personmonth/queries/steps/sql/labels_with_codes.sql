SELECT industry, book_id, row_no, naics
FROM workbook_labels LEFT JOIN industry_code_map USING (industry)
