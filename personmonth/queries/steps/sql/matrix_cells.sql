SELECT book_id, sheet_index, row_no, 2008 + col_no - 14 AS year, number AS value
FROM account_cells
WHERE sheet_index BETWEEN 2 AND 14 AND row_no BETWEEN 11 AND 96 AND col_no BETWEEN 14 AND 25
