SELECT book_id AS book, sheet AS tab, row_no, col_no, number AS amount FROM account_cells
