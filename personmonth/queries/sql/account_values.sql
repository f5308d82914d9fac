SELECT g.book_id, s.sheet_index, g.row_no, g.year, s.title AS measure, g.industry, c.number AS value
FROM industry_year_grid g
JOIN sheet_catalog s USING (book_id)
LEFT JOIN account_cells c
    ON c.book_id = g.book_id AND c.sheet_index = s.sheet_index
    AND c.row_no = g.row_no AND c.col_no = 14 + g.year - 2008
