SELECT t.book_id, t.row_no - 3 AS sheet_index, t.text AS title, min(c.sheet) AS sheet
FROM account_cells t
LEFT JOIN account_cells c ON c.book_id = t.book_id AND c.sheet_index = t.row_no - 3
WHERE t.sheet_index = 1 AND t.col_no = 3 AND t.row_no BETWEEN 5 AND 17 AND t.text IS NOT NULL
GROUP BY t.book_id, t.row_no, t.text
